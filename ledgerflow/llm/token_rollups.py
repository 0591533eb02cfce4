"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes come in named batches of signed rows: +1 for a document that arrives,
-1 for one that leaves, and both for one whose count is revised.  A batch is
summed once and its sums are added to the store; totals are the sum of all
batches, so they never need a second look at the corpus.  Repeated ids count as
often as they occur, NULL sources and languages have totals of their own, and a
batch without changes is committed and changes nothing.

A commit is idempotent.  Its sums are written under a name that no other attempt
uses, then one row in ``commits`` makes them count.  A batch that is already
committed is not applied again, and if two attempts commit the same batch at
once, only the one with the smaller name counts.  Batches are numbered in the
order of their commits; those committed at the same time are told apart by name.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.token_files import encoder
from ledgerflow.llm.words import chunks
from ledgerflow.session import in_python

KEYS = ("source", "lang", "tokenizer")
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
_COMMITS = "batch string, attempt string, number long"


def _counts(definition: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for ids, sources, langs, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sources, pa.string()), pa.array(langs, pa.string()),
                 pa.array(encode(texts)[1].astype(np.int64))], ["doc_id", "source", "lang", "tokens"])
    return rows


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens``; NULL text has no tokens.

    The tokenizer's version is the checksum of its definition.
    """
    texts = documents.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = in_python(texts, _counts(definition), "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(f"{zlib.crc32(definition.encode()):08x}"))


def arrivals(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, "tokens", F.lit(1).alias("sign"))


def departures(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, "tokens", F.lit(-1).alias("sign"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of ``before`` by those of ``after``."""
    return departures(before).unionByName(arrivals(after))


class TokenRollup:
    """The store of deltas in ``folder``, a shared folder that starts out empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for table, schema in (("deltas", _DELTAS), ("commits", _COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.folder}/{table}")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False if it was committed before."""
        done = self._table("commits", _COMMITS).agg(
            F.coalesce(F.max("number"), F.lit(0)).alias("number"), F.max(F.col("batch") == batch).alias("again")).first()
        if done.again:
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(F.sum(F.col("sign").cast("long")).alias("documents"),
                                          F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.select("*", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/deltas")
        self.spark.createDataFrame([(batch, attempt, done.number + 1)], _COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/commits")
        return True

    def _valid(self) -> DataFrame:
        """The sums that count, with the number of their batch."""
        first = F.min(F.struct("attempt", "number"))
        commits = self._table("commits", _COMMITS).groupBy("batch").agg(first.alias("first")).select("batch", "first.*")
        return self._table("deltas", _DELTAS).join(commits, ["batch", "attempt"])

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens``; keys whose documents have all left are gone."""
        return (self._valid().groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))

    def history(self) -> DataFrame:
        """``number, batch, source, lang, tokenizer, documents, tokens``: totals after each batch that changed them.

        A key whose documents have all left has totals of 0 from then on.
        """
        so_far = Window.partitionBy(*KEYS).orderBy("number", "batch").rowsBetween(Window.unboundedPreceding, 0)
        return self._valid().select("number", "batch", *KEYS, F.sum("documents").over(so_far).alias("documents"),
                                    F.sum("tokens").over(so_far).alias("tokens"))
