r"""Groups of near-identical documents, by an LSH forest confirmed on whole texts.

A document's set holds its distinct runs of five words (lower-case A to Z,
words between ASCII white space); a shorter text is one run.  Two documents are
linked if their sets have a Jaccard similarity of at least ``least`` percent,
and groups are the connected components of the links.

1. Documents with equal sets fall together; the smallest id stands for them.
2. The forest: an order reads a few bytes of the MinHash signature, and documents
   are sorted by them.  Documents that share the first bytes of an order hang
   below one node of its prefix tree.  Below a node with at most NODE documents,
   sorted neighbours are compared by their whole signatures, those with the
   longest common prefix first.  Where more documents share a node, they are
   sorted again by more orders, in which a node has a longer prefix.
3. Candidates that hang together form a family.  Its members' whole texts are
   compared exactly, in blocks of bounded size, and only links that span a
   group leave a task, not all pairs.

A pair of similarity s shares no node of a depth d with a probability of about
(1 - s**d)**orders: at 0.80 one in 30,000 for the first forest, and at most one in
a thousand for the deepest.  Below a node that is crowded even there, all documents
are candidates of each other.  Texts that are NULL or have no words are linked with
nothing, as are rows without id.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import touched
from ledgerflow.llm.words import chunks, hashed, joined, scrambled
from ledgerflow.operators.components import connected_components
from ledgerflow.session import in_python, share_package, store

RUN = 5
#: MinHash values of a document, of which a byte each is kept.
SIGNATURE = 128
#: Most documents below one node that are compared by their signatures.
NODE = 2048
#: Orders and prefix length in bytes: of the first forest, and of those for documents below crowded nodes.
FORESTS = ((20, 4), (64, 6), (96, 8))
#: Bytes by which an order sorts.
_PLACE = 8
#: Documents and runs that one comparison task holds of each of its two blocks.
BLOCK_DOCUMENTS, BLOCK_RUNS = 800, 1_500_000

_RANDOM = np.random.default_rng(20)
_TIMES = _RANDOM.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.concatenate([_RANDOM.permutation(SIGNATURE) for _ in range(12)]).reshape(-1, _PLACE)


def run_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct run hashes of each text."""
    words, counts = hashed(texts, lower=True)
    runs = words
    if len(words) >= RUN:
        runs = words[:len(words) - RUN + 1]
        for k in range(1, RUN):
            runs = joined(runs, words[k:len(words) - RUN + 1 + k])
    out, first = [], 0
    for n in counts.tolist():
        if n >= RUN:
            out.append(np.unique(runs[first:first + n - RUN + 1]))
        elif n:
            short = np.full(1, n, dtype=np.uint64)
            for k in range(n):
                short = joined(short, words[first + k:first + k + 1])
            out.append(short)
        else:
            out.append(words[:0])
        first += n
    return out


def signature(runs: np.ndarray) -> np.ndarray:
    """One byte of each MinHash value of a set that is not empty."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(runs), 2048):
        np.minimum(low, (runs[at:at + 2048, None] * _TIMES).min(axis=0), out=low)
    return (scrambled(low) >> np.uint64(56)).astype(np.uint8)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size, fingerprint and signature of its set."""
    for ids, texts in chunks(batches):
        sets = run_sets(texts)
        sizes = [len(s) for s in sets]
        prints, signatures = [], []
        for runs in sets:
            if not len(runs):
                prints.append((None, None))
                signatures.append(None)
                continue
            prints.append((int(np.bitwise_xor.reduce(scrambled(runs)).view(np.int64)),
                           int(np.add.reduce(scrambled(~runs)).view(np.int64))))
            signatures.append(signature(runs).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
             pa.array([p[1] for p in prints], pa.int64()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "signature"])


def _places(orders: np.ndarray):
    """Each document's place in each order, with one bit of every signature value."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signatures = batch.column(0).to_numpy(), b"".join(batch.column(1).to_pylist())
            marks = np.frombuffer(signatures, np.uint8).reshape(-1, SIGNATURE)
            bits = np.packbits(marks & 1, axis=1).view(np.int64)
            for at, order in enumerate(orders):
                place = np.ascontiguousarray(marks[:, order]).view(">i8").ravel().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), at, np.int32)), pa.array(place), pa.array(ids),
                     pa.array(bits[:, 0]), pa.array(bits[:, 1])], ["at", "place", "doc_id", "bits_a", "bits_b"])
    return rows


def least_bits(least: int) -> float:
    """Equal bits of two signatures that a pair at the limit falls short of once in 300,000 times."""
    equal = (1 + least / 100) / 2
    return SIGNATURE * equal - 4.5 * (SIGNATURE * equal * (1 - equal)) ** 0.5


def spanning_links(node: np.ndarray, bits: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Positions of alike rows below the same node: enough links to hold together all that are alike.

    Rows lie in sorted order; nearer ones are compared first.
    """
    group, links = np.arange(len(node)), []
    ends = np.searchsorted(node, node, side="right")
    rows, step = np.arange(len(node)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < ends[rows]]
        apart = rows[group[rows] != group[rows + step]]
        differing = np.bitwise_count((bits[apart] ^ bits[apart + step]).view(np.uint64)).sum(axis=1, dtype=np.int64)
        for i in apart[SIGNATURE - differing >= wanted].tolist():
            if group[i] != group[i + step]:
                links.append((i, i + step))
                below = group[np.searchsorted(node, node[i]):ends[i]]
                below[below == group[i + step]] = group[i]
    return links


def _alike(wanted: float):
    """Links between alike documents below each node; rows come sorted and nodes lie whole in a task."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), np.int64)
        for batch in chain(batches, (None,)):
            if batch is not None:
                held = np.concatenate((held, np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])))
            if not len(held):
                continue
            new = np.any(held[1:, :2] != held[:-1, :2], axis=1)
            node = np.concatenate(([0], np.cumsum(new)))
            whole = len(held) if batch is None else int(np.searchsorted(node, node[-1]))
            found = np.array(spanning_links(node[:whole], held[:whole, 3:], wanted), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(held[found[:, k], 2]) for k in range(2)], ["src", "dst"])
            held = held[whole:]
    return links


def candidates(signatures: DataFrame, least: int) -> DataFrame:
    """``src, dst``: links that hold together all documents that may be near copies.

    ``signatures`` is a stored table of doc_id and signature.
    """
    found, first = None, 0
    for orders, depth in FORESTS:
        rows = in_python(signatures.select("doc_id", "signature"), _places(_ORDERS[first:first + orders]),
                         "at int, place long, doc_id long, bits_a long, bits_b long")
        rows = rows.withColumn("node", F.shiftrightunsigned("place", 8 * (_PLACE - depth)))
        crowded = store(rows.groupBy("at", "node").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"))
                        .where(F.col("n") > NODE), "near-crowded")
        sparse = (rows.join(crowded, ["at", "node"], "left_anti").repartition("at", "node")
                  .sortWithinPartitions("at", "place").select("at", "node", "doc_id", "bits_a", "bits_b"))
        links = store(in_python(sparse, _alike(least_bits(least)), "src long, dst long"), "near-links")
        found = links if found is None else found.union(links)
        if crowded.isEmpty():
            return found
        first += orders
        if (orders, depth) != FORESTS[-1]:
            again = rows.join(crowded, ["at", "node"], "left_semi").select("doc_id").distinct()
            signatures = store(signatures.join(again, "doc_id", "left_semi"), "near-again")
    return found.union(rows.join(crowded, ["at", "node"]).select(F.col("doc_id").alias("src"), F.col("low").alias("dst")))


def similar(sets: list[np.ndarray], least: int) -> np.ndarray:
    """For each set the position of the first set of its group, by exact similarity."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(count), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    held = shared[column]
    owner, column = owner[held], (np.cumsum(shared) - 1)[column[held]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((count, count), dtype=np.int64)
    width = max(1, min(int(shared.sum()), 8_000_000 // count))
    cuts = np.searchsorted(column, np.arange(0, int(shared.sum()) + width, width))
    for part, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        holds = np.zeros((count, width), dtype=np.float32)
        holds[owner[i:j], column[i:j] - part * width] = 1
        common += np.rint(holds @ holds.T).astype(np.int64)
    link = 100 * common >= least * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(count, -1)
    for root in range(count):
        if group[root] < 0:
            front = np.array([root])
            while len(front):
                group[front] = root
                front = np.flatnonzero(link[front].any(axis=0) & (group < 0))
    return group


def _confirmed(least: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        first = ids[:0]
        if len(ids) > 1:
            sets = run_sets([t.as_py() for t in table.column("text")])
            first = ids[similar(sets, least)]
        linked = first != ids if len(first) else np.zeros(len(ids), dtype=bool)
        return pa.table({"src": pa.array(ids[linked]), "dst": pa.array(first[linked] if len(first) else first)})
    return compare


def near_copy_groups(documents: DataFrame, least: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``; the smallest id of a group is kept.

    ``documents`` has doc_id and text; an empty table gives an empty one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    features = store(in_python(texts, _features, "doc_id long, n_shingles long, print_a long, print_b long, "
                                                 "signature binary"), "near-features")
    same = store(features.where("print_a IS NOT NULL AND doc_id IS NOT NULL").groupBy("print_a", "print_b")
                 .agg(F.min("doc_id").alias("first")), "near-same")
    firsts = features.join(same, ["print_a", "print_b"]).where("doc_id = first").dropDuplicates(
        ["print_a", "print_b"]).select("doc_id", "n_shingles", "signature")
    firsts = store(firsts, "near-firsts")
    families = store(connected_components(candidates(firsts, least)).withColumnRenamed("node", "doc_id"), "near-families")
    confirmed = connected_components(_links(texts, firsts, families, least))
    reached = features.select("doc_id", "n_shingles", "print_a", "print_b").join(
        same, ["print_a", "print_b"], "left").join(confirmed, F.col("first") == F.col("node"), "left")
    group = F.coalesce("component", "first", "doc_id")
    return reached.select("doc_id", "n_shingles", group.alias("component_id"),
                          group.eqNullSafe(F.col("doc_id")).alias("kept"))


def _links(texts: DataFrame, firsts: DataFrame, families: DataFrame, least: int) -> DataFrame:
    """Exact links inside each family, as links to the first member of a group."""
    members = firsts.select("doc_id", "n_shingles").join(families, "doc_id")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_RUNS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = store(members.join(store(blocks, "near-blocks"), "component")
                    .select("doc_id", "component", "blocks", own.alias("own")).distinct(), "near-members")
    maybe, _ = touched(texts, members, "doc_id")
    pairs = maybe.join(members, "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    share_package(texts.sparkSession)
    return (pairs.select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                         "doc_id", "text")
            .groupBy("component", "a", "b").applyInArrow(_confirmed(least), "src long, dst long"))
