"""Corpus jobs with their production settings: each takes a session and a folder of tables.

The folder holds ``documents``, ``benchmark``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (alignment, chat_examples, contamination, host_rules, language_model, mixing, near_copies, neighbours,
                            passages, sharding, token_files)
from ledgerflow.llm.tables import read
from ledgerflow.session import new_run_dir, store

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_TEXT = 2
SHARDS = 8

#: The one bulk feed; all other sources are chosen feeds.
BULK_SOURCES = ("src0",)
MIX = mixing.Mix(weights={"domain": {"bulk": 0.3, "chosen": 0.7},
                          "lang": {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}})


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON, from ``folder`` or the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER).read_text()


def domain_of(source: str = "source") -> Column:
    return F.when(F.col(source).isin(*BULK_SOURCES), "bulk").otherwise("chosen")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and describe what the files hold, document by document."""
    path = new_run_dir(spark, "token-file")
    token_files.write_token_file(read(spark, folder, "documents"), path, tokenizer_definition(), END_OF_TEXT)
    return token_files.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and epochs chosen for the target weights of domains, languages and sources."""
    counted = store(read(spark, folder, "documents").select(
        "doc_id", domain_of().alias("domain"), "lang", "source", mixing.n_tokens(F.col("text")).alias("n_tokens")),
        "mix-documents")
    chosen = mixing.take(counted, mixing.cuts(counted, MIX), MIX, F.col("domain"))
    return chosen.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 50-word windows that an earlier document holds."""
    return passages.without_repeats(read(spark, folder, "documents"), 50, texts=False)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; a fifth of them is held out from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return language_model.score_texts(read(spark, folder, "documents"), fold == 1)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word runs agree to 85 percent or more."""
    return near_copies.near_copy_groups(read(spark, folder, "documents"), 85)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of each document and the verdict that takes its source into account."""
    measured = store(read(spark, folder, "documents").select(
        "doc_id", "source", host_rules.measures(F.col("text")).alias("measures")), "measures")
    judged = host_rules.judge(measured, "measures", "source", "verdict")
    return judged.select("doc_id", *[f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "verdict.base_failed", "verdict.kept", "verdict.shrunk_rate")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item."""
    hits = contamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10)
    n_hit = F.aggregate("edges", F.struct(F.lit(0).alias("n"), F.lit(-1).alias("sign")), lambda done, edge: F.struct(
        (done["n"] + done["sign"] * edge).alias("n"), (-done["sign"]).alias("sign")))["n"].cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, close in size, language and source."""
    table = store(sharding.points(read(spark, folder, "documents"), F.col("doc_id"), F.crc32(
        F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "points")
    placed = sharding.with_slots(sharding.kd_shards(table, SHARDS), ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer meet in all documents."""
    tokenizers = Path(os.environ["TOKENIZER_DIR"])
    return alignment.align(read(spark, folder, "documents"), (tokenizers / BYTE_TOKENIZER).read_text(),
                           (tokenizers / PIECE_TOKENIZER).read_bytes())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest(read(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def chat_examples_round_trip(turns: DataFrame) -> DataFrame:
    """Write an example for each assistant turn and describe the conversations that the examples hold."""
    spark = turns.sparkSession
    path = new_run_dir(spark, "chat-examples")
    chat_examples.write_examples(turns, path)
    back = chat_examples.read_conversations(spark, path).select(
        "conv_id", "text", chat_examples.turns_of(F.col("text")).alias("turns"), F.array_join("replies", "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
