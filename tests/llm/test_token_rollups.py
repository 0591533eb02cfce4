"""Token totals after batches of signed changes, against recounts of what is left."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import token_rollups
from ledgerflow.llm.queries import tokenizer_definition

COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


@pytest.fixture()
def rollup(spark, scratch):
    return token_rollups.TokenRollup(spark, scratch)


def recount(rows):
    documents, tokens = Counter(), Counter()
    for _, *key, n in rows:
        documents[tuple(key)] += 1
        tokens[tuple(key)] += n
    return {key: (documents[key], tokens[key]) for key in documents}


def totals(frame):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in frame.collect()}


def test_totals_follow_arrivals_departures_and_revisions(spark, rollup):
    rows = [(i, ("a", "b", None)[i % 3], ("en", None)[i % 2], "v1", i) for i in range(60)] + [(5, "b", "en", "v1", 7)]
    gone, stay = rows[:20] + [r for r in rows[20:] if r[1] == "a"], [r for r in rows[20:] if r[1] != "a"]
    revised = [(i, s, g, "v2", n + 3) for i, s, g, _, n in stay]
    frames = [spark.createDataFrame(t, COUNTS) for t in (rows, gone, stay, revised)]
    assert rollup.commit("load", token_rollups.arrivals(frames[0])) and totals(rollup.totals()) == recount(rows)
    assert rollup.commit("leave", token_rollups.departures(frames[1])) and totals(rollup.totals()) == recount(stay)
    assert rollup.commit("nothing", token_rollups.arrivals(frames[0].limit(0)))
    assert rollup.commit("revise", token_rollups.revisions(*frames[2:]))
    assert totals(rollup.totals()) == recount(revised)
    for batch in ("load", "leave", "nothing", "revise"):
        assert not rollup.commit(batch, token_rollups.arrivals(frames[0]))
    assert totals(rollup.totals()) == recount(revised)
    history = rollup.history()
    assert totals(history.where("batch = 'load'")) == recount(rows)
    left = totals(history.where("batch = 'leave'"))
    assert left == {key: recount(stay).get(key, (0, 0)) for key in recount(gone)}
    assert {(r.number, r.batch) for r in history.collect()} == {(1, "load"), (2, "leave"), (4, "revise")}


def test_sums_without_a_commit_do_not_count(spark, rollup, monkeypatch):
    counts = spark.createDataFrame([(1, "a", "en", "v1", 5)], COUNTS)
    create = spark.createDataFrame

    def lost(*_):
        raise ConnectionError("made up: the job dies before its commit")

    monkeypatch.setattr(spark, "createDataFrame", lost)
    with pytest.raises(ConnectionError):
        rollup.commit("load", token_rollups.arrivals(counts))
    monkeypatch.setattr(spark, "createDataFrame", create)
    assert spark.read.parquet(f"{rollup.folder}/deltas").count() == 1 and rollup.totals().count() == 0
    assert rollup.commit("load", token_rollups.arrivals(counts))
    assert totals(rollup.totals()) == {("a", "en", "v1"): (1, 5)}


def test_of_two_attempts_at_once_one_counts(spark, rollup):
    counts = spark.createDataFrame([(1, "a", "en", "v1", 5)], COUNTS)
    rollup.commit("load", token_rollups.arrivals(counts))
    for table in ("deltas", "commits"):  # made up: what a second attempt writes that has not seen the first
        folder = f"{rollup.folder}/{table}"
        again = spark.createDataFrame(spark.read.parquet(folder).collect(), spark.read.parquet(folder).schema)
        again.withColumn("attempt", F.concat(F.lit("z"), "attempt")).write.mode("append").parquet(folder)
    assert totals(rollup.totals()) == totals(rollup.history()) == {("a", "en", "v1"): (1, 5)}


def test_counts_equal_the_tokenizer(spark):
    texts = ["Plain words, twice: plain words.", "", None, "caf\u00e9 \u4e2d\u6587 \U0001f600", "x" * 5000]
    documents = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)],
                                      "doc_id long, text string, source string, lang string")
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    counted = token_rollups.count_tokens(documents, tokenizer_definition())
    assert {r.doc_id: r.tokens for r in counted.collect()} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert token_rollups.count_tokens(documents.limit(0), tokenizer_definition()).count() == 0
