"""Cut a corpus into shards of near-equal bytes with a k-d tree over its metadata.

Every document is a point: size, language and source.  A node of the tree that
needs several shards is split along the dimension in which its documents lie
widest apart, at the weighted median of their bytes, until every leaf is one
shard.  Documents close in metadata so end up in the same shard.

Medians come from histograms of bytes that are refined around the median; each
round is one aggregation over a narrow table, of which one row for each node
reaches the driver.  Where many documents share one value, for instance one
source, a hash of the id orders them, so the tie can be split as finely as the
bytes ask for.

A NULL text takes one byte, its line end; a NULL language or source counts as an
empty one.  Rows that repeat an id are placed one by one, side by side.  An empty
table stays empty.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import numbered
from ledgerflow.session import store

#: Values of a dimension; the bits below order documents that share a value.
_VALUE_BITS, _TIE_BITS = 20, 42
_BINS_LOG2 = 12
DIMENSIONS = 3


def n_bytes(text: Column) -> Column:
    """Bytes that a document takes in a shard: its text in UTF-8 and a line end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _places(size: Column, lang: Column, source: Column) -> list[Column]:
    """Position in each dimension, from 0 to 2**20."""
    top = (1 << _VALUE_BITS) - 1
    labels = [F.pmod(F.xxhash64(F.coalesce(c, F.lit(""))), F.lit(top)) for c in (lang, source)]
    return [F.least(F.lit(top), F.floor(F.log2(size.cast("double")) * (1 << 15))).cast("long"), *labels]


def points(documents: DataFrame, *kept: Column) -> DataFrame:
    """A narrow table: the given columns, ``size``, and one sortable key for each dimension."""
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 64 - _TIE_BITS)
    keys = [(F.shiftleft(place, _TIE_BITS) + tie).alias(f"key_{k}") for k, place in enumerate(
        _places(n_bytes(F.col("text")), F.col("lang"), F.col("source")))]
    return documents.select(*kept, n_bytes(F.col("text")).alias("size"), *keys)


def _case(node: Column, values: dict[int, int]) -> Column:
    """The whole number given for each node, or NULL; an array with a place for each shard."""
    table = [values.get(n) for n in range(max(values) + 1)]
    return F.get(F.from_json(F.lit(json.dumps(table)), "array<bigint>"), node)


def _medians(rows: DataFrame, wanted: dict[int, int]) -> dict[int, int]:
    """For each ``node`` the key up to which its documents hold the wanted number of bytes."""
    low = dict.fromkeys(wanted, 0)
    before = dict.fromkeys(wanted, 0)
    node, so_far = F.col("node"), Window.partitionBy("node").orderBy("bin")
    for bits in range(_VALUE_BITS + _TIE_BITS - _BINS_LOG2, -_BINS_LOG2, -_BINS_LOG2):
        width = max(bits, 0)
        offset = F.col("key") - _case(node, low)
        bins = 1 << (_BINS_LOG2 + min(bits, 0))
        sums = (rows.where((offset >= 0) & (offset < F.lit(bins << width)))
                .groupBy("node", F.shiftright(offset, width).alias("bin")).agg(F.sum("size").alias("n"))
                .withColumn("upto", _case(node, before) + F.sum("n").over(so_far)))
        reached = sums.where(F.col("upto") >= _case(node, wanted)).groupBy("node").agg(
            F.min(F.struct("bin", (F.col("upto") - F.col("n")).alias("before"))).alias("first"))
        for r in reached.collect():
            low[r["node"]] += r["first"]["bin"] << width
            before[r["node"]] = r["first"]["before"]
    return low


def _split(rows: DataFrame, leaves: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """For each node with several shards: dimension, last key of the left part, shards of the left part."""
    spans = rows.groupBy("node").agg(F.sum("size").alias("size"), *[
        F.shiftright(F.max(f"key_{k}") - F.min(f"key_{k}"), _TIE_BITS).alias(f"span_{k}") for k in range(DIMENSIONS)])
    spans = {r["node"]: r for r in spans.collect()}
    wide = {n: max(range(DIMENSIONS), key=lambda k: spans[n][f"span_{k}"]) for n in leaves if n in spans}
    if not wide:
        return {}
    along = F.get(_keys(), _case(F.col("node"), wide).cast("int"))
    left = {n: leaves[n] // 2 for n in wide}
    wanted = {n: -(-spans[n]["size"] * left[n] // leaves[n]) for n in wide}
    cut = _medians(store(rows.select("node", "size", along.alias("key")), "shard-keys"), wanted)
    return {n: (wide[n], cut[n], left[n]) for n in wide}


def _keys() -> Column:
    return F.array(*[f"key_{k}" for k in range(DIMENSIONS)])


def _leaf(levels: list[dict[int, tuple[int, int, int]]]) -> Column:
    """The node that a document reaches after the splits of all levels.

    The levels are data that each document walks through, so the expression
    stays as small for thousands of shards as for two.
    """
    table = [[dict(zip(("dimension", "cut", "left"), level[n])) if n in level else None
              for n in range(max(level) + 1)] for level in levels]
    walked = F.from_json(F.lit(json.dumps(table)), "array<array<struct<dimension:int,cut:bigint,left:int>>>")

    def step(node: Column, level: Column) -> Column:
        split = F.get(level, node)
        return node + F.when(F.get(_keys(), split["dimension"]) > split["cut"], split["left"]).otherwise(0)

    return F.aggregate(walked, F.lit(0), step)


def kd_shards(table: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) to a stored table made by ``points``."""
    narrow = table.select("size", *[f"key_{k}" for k in range(DIMENSIONS)])
    leaves, levels = {0: shards}, []
    while any(n > 1 for n in leaves.values()):
        open_nodes = {node: n for node, n in leaves.items() if n > 1}
        rows = narrow.withColumn("node", _leaf(levels))
        splits = _split(rows.where(_case(F.col("node"), open_nodes).isNotNull()), open_nodes)
        if not splits:
            break
        levels.append(splits)
        for node, (_, _, left) in splits.items():
            leaves[node + left] = leaves[node] - left
            leaves[node] = left
        leaves |= dict.fromkeys(open_nodes.keys() - splits.keys(), 1)  # nodes without documents
    return table.withColumn("shard", _leaf(levels).cast("long")).drop(*[f"key_{k}" for k in range(DIMENSIONS)])


def shards_for(total_bytes: int, target_bytes: int) -> int:
    """How many shards hold ``total_bytes`` with about ``target_bytes`` each."""
    return max(1, round(total_bytes / target_bytes))


def with_slots(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Number the documents of each shard from 0 without gaps in ``slot``."""
    return numbered(sharded, "shard", order, "slot")
