"""Mix sources to target weights by hierarchical budgeting.

Documents hang on a tree of domains, languages and sources.  A token budget is
handed down the tree in proportion to the weights.  A branch that has too few
tokens, even if every document is repeated ``max_epochs`` times, gives its
surplus to its siblings first; only what all siblings together cannot take goes
up to the next level.

Each source then reads its documents in epochs, each in a seeded random order,
and takes the prefix that fits its budget: some whole epochs, and from the next
one the documents before a cut.  A cut is one hash value per source, found from
a histogram, so no source is sorted as a whole and choosing documents needs no
shuffle of texts.

A token is a word here: a run of characters between ASCII white space.  NULL
domains, languages and sources are branches of their own; NULL texts have no
tokens and come with the prefix they stand in.  Rows that repeat an id are taken
or left together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import free_name
from ledgerflow.session import store

LEVELS = ("domain", "lang", "source")
#: Parts of an epoch's random order in the histogram that finds a cut.
_PARTS_LOG2 = 12


@dataclass(frozen=True)
class Mix:
    """Weights per level (1 where none is given), and how often a document may be taken."""

    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    tokens_share: float = 1.0   # budget as a share of all tokens there are
    max_epochs: int = 4
    seed: int = 17


def n_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(mix: Mix, level: str) -> Column:
    given = mix.weights.get(level)
    if not given:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.coalesce(F.col(level), F.lit(""))), F.lit(1.0)).cast("double")


def _share_out(nodes: DataFrame, parents: list[str], order: list[str]) -> DataFrame:
    """Divide each parent's ``given`` among its nodes by ``weight``, none above its ``room``.

    Nodes are filled in the order in which they would run full; the rest is
    divided by weight among those that never do.
    """
    fullness = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    nodes = nodes.withColumn("fullness", fullness)
    whole = Window.partitionBy(*parents)
    ahead = whole.orderBy("fullness", *order)
    full_before = F.sum(F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)).over(
        ahead.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(ahead.rowsBetween(0, Window.unboundedFollowing))
    full = (F.col("weight") > 0) & (
        F.coalesce(full_before, F.lit(0.0)) + weight_left * F.col("fullness") <= F.col("given"))
    nodes = nodes.withColumn("full", full)
    taken = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    own = F.when(F.col("full"), F.col("room")).when(F.col("weight") > 0, F.least(
        F.col("room"), (F.col("given") - taken) * F.col("weight") / open_weight)).otherwise(0.0)
    return nodes.withColumn("given", own).drop("fullness", "full", "weight", "room")


def budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """Add ``given``, a token budget, to ``leaves`` (domain, lang, source, tokens)."""
    all_tokens = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("all_tokens"))
    given = all_tokens.select((F.col("all_tokens") * F.lit(float(mix.tokens_share))).alias("given"))
    parents: list[str] = []
    for depth, level in enumerate(LEVELS, 1):
        reachable = F.lit(True)  # a branch of weight 0 takes nothing, so it is no room
        for lower in LEVELS[depth:]:
            reachable = reachable & (_weight(mix, lower) > 0)
        nodes = leaves.groupBy(*LEVELS[:depth]).agg(
            (F.sum(F.when(reachable, F.col("tokens")).otherwise(0)) * float(mix.max_epochs)).alias("room"))
        nodes = nodes.withColumn("weight", _weight(mix, level))
        if parents:
            upper = given.toDF(*[f"_{c}" for c in parents], "given")
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parents]
            nodes = nodes.join(upper, same).drop(*[f"_{c}" for c in parents])
        else:
            nodes = nodes.crossJoin(F.broadcast(given))
        parents = list(LEVELS[:depth])
        given = _share_out(nodes, parents[:-1], parents).select(*parents, "given")
    return given


def _order(mix: Mix, epoch: Column, doc_id: str) -> Column:
    """The document's place in the random order of an epoch, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), epoch, F.col(doc_id)), 1)


def cuts(documents: DataFrame, mix: Mix) -> DataFrame:
    """``domain, lang, source, epochs, cut``: whole epochs to take, and the last hash of the next one.

    ``documents`` is a stored table of doc_id, the three levels and n_tokens.
    """
    leaves = store(documents.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), "mix-leaves")
    given = store(budgets(leaves, mix), "mix-budgets").toDF(*[f"_{c}" for c in LEVELS], "given")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]
    epochs = F.when(F.col("tokens") > 0, F.least(F.floor(F.col("given") / F.col("tokens") + 1e-9),
                                                 F.lit(mix.max_epochs))).otherwise(0).cast("int")
    plan = leaves.join(given, same).select(
        F.xxhash64(*LEVELS).alias("leaf"), *LEVELS, epochs.alias("epochs"),
        (F.col("given") - epochs * F.col("tokens")).alias("left"))
    plan = store(plan, "mix-plan")
    rows = documents.select(F.xxhash64(*LEVELS).alias("leaf"), "doc_id", "n_tokens").join(
        plan.select("leaf", "epochs", "left"), "leaf").withColumn("at", _order(mix, F.col("epochs"), "doc_id"))
    part = F.shiftright("at", 63 - _PARTS_LOG2)
    so_far = Window.partitionBy("leaf").orderBy("part")
    parts = rows.groupBy("leaf", part.alias("part")).agg(F.sum("n_tokens").alias("n"), F.first("left").alias("left"))
    parts = parts.withColumn("upto", F.sum("n").over(so_far)).where(F.col("upto") > F.col("left"))
    split = store(parts.groupBy("leaf").agg(F.min_by(F.struct("part", (F.col("upto") - F.col("n")).alias("before")),
                                                     "part").alias("split")), "mix-split")
    inside = rows.join(split, "leaf").where(part == F.col("split.part"))
    running = F.col("split.before") + F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = inside.withColumn("upto", running).where(F.col("upto") <= F.col("left")).groupBy("leaf").agg(
        F.max("at").alias("last"))
    nothing_more = F.shiftleft(F.col("split.part"), 63 - _PARTS_LOG2)
    return store(plan.join(split, "leaf", "left").join(last, "leaf", "left").select(
        *LEVELS, "epochs", F.when(F.col("split").isNull(), F.lit((1 << 63) - 1))
        .otherwise(F.coalesce("last", nothing_more - 1)).alias("cut"),
        (F.col("epochs") < mix.max_epochs).alias("more")), "mix-cuts")


def take(documents: DataFrame, cut: DataFrame, mix: Mix, domain: Column, into: str = "epoch") -> DataFrame:
    """The chosen documents with all their columns; one row for each epoch that takes a document."""
    names = [free_name(documents, f"cut_{c}") for c in cut.columns]
    cut = cut.toDF(*names)
    marked = free_name(documents, "mix_domain")
    frame = documents.withColumn(marked, domain)
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip((marked, "lang", "source"), names, strict=False)]
    epochs, last, more = names[3:]
    taken = F.col(epochs) + (F.col(more) & (_order(mix, F.col(epochs), "doc_id") <= F.col(last))).cast("int")
    return (frame.join(cut, same).withColumn(marked, taken).where(F.col(marked) > 0)
            .withColumn(into, F.explode(F.sequence(F.lit(0), F.col(marked) - 1))).drop(marked, *names))
