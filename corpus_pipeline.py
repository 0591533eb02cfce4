"""From raw documents to shards: rules, near copies, benchmark passages, mixture, shards.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of ``documents``; the last adds shard and slot.  A stage
works on tables of any columns beside the usual ones, and on empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, host_rules, mixing, near_copies, sharding
from ledgerflow.llm.queries import domain_of
from ledgerflow.llm.tables import free_name, read, touched
from ledgerflow.session import store

#: A document with more of its words in benchmark passages goes; others lose the passages.
MOST_HIT_SHARE = 0.2
#: Bytes that a shard should hold: a file that a training process can keep in memory.
SHARD_BYTES = 1 << 26
MIX = mixing.Mix(weights={"domain": {"bulk": 0.3, "chosen": 0.7}}, tokens_share=0.9, max_epochs=1)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a hard rule, or a soft one, whose limits depend on their host."""
    measures = free_name(docs, "measures")
    measured = store(docs.withColumn(measures, host_rules.measures(F.col("text"))), "measured")
    verdict = free_name(measured, "verdict")
    judged = host_rules.judge(measured, measures, "source", verdict)
    return judged.where(F.col(verdict)["kept"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat an id, one stays.
    """
    groups = near_copies.near_copy_groups(docs, 80).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    changed = store(groups.where("NOT kept OR n > 1").select("doc_id", "kept"), "near-changed")
    maybe, clean = touched(docs, changed, "doc_id")
    kept = maybe.join(changed.where("NOT kept"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(clean)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of documents; drop documents that mostly consist of them."""
    return contamination.without_hits(docs, read(spark, sf_dir, "benchmark"), 10, MOST_HIT_SHARE)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their weights."""
    counted = store(docs.select("doc_id", domain_of().alias("domain"), "lang", "source",
                                mixing.n_tokens(F.col("text")).alias("n_tokens")), "mix-documents")
    return mixing.take(docs, mixing.cuts(counted, MIX), MIX, domain_of(), free_name(docs, "epoch")).select(
        *docs.columns)


def byte_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a shard of about SHARD_BYTES and number the documents of each shard.

    Whole documents travel beside their points, so no join by id has to find them again.
    """
    whole = F.struct(*docs.columns).alias("document")
    table = store(sharding.points(docs, F.col("doc_id"), whole), "points")
    shards = sharding.shards_for(table.agg(F.sum("size")).first()[0] or 0, SHARD_BYTES)
    return sharding.with_slots(sharding.kd_shards(table, shards), ["doc_id"]).select(
        "document.*", F.col("shard").cast("int").alias(free_name(docs, "shard")),
        F.col("slot").alias(free_name(docs, "slot")))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("target mixture", target_mixture),
    ("byte shards", byte_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
