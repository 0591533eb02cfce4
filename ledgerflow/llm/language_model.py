r"""Score texts with a bigram model held in log-frequency Bloom filters.

Training counts every word, with one end symbol per document, and every pair of
neighbouring words, over all training documents.  A pair seen often enough for
step k of STEPS is entered k times in a Bloom filter, with the numbers 1 to k.
A reader asks for (pair, 1), (pair, 2), ... until a probe fails, and so reads
the quantised count.

    P(word | before) = (seen(before, word) + spare * P(word)) / (count(before) + spare)
    spare            = STEADY + SHARE * count(before)

``P(word)`` is the smoothed word probability of the corpus, and the end symbol
stands before the first word.

Pairs that hold at least one part in PAIRS of all tokens are in a filter that is
broadcast; there are at most PAIRS of them.  All other pairs are in filter parts,
whose number grows with the corpus.  Tasks look up frequent pairs themselves and
send the rest, packed, to the parts.  Counts of the words that hold one part in
WORDS of all tokens are broadcast in the same way.  Rarer words share one symbol
within pairs; their own probability, with their exact count, multiplies it.

Words: runs between ASCII white space, A to Z lower-cased.  NULL text is the end
symbol alone.  An empty training set knows no word.  Repeated ids are scored row
by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import CHUNK, chunks, hashed, joined, packed, scrambled, unpacked
from ledgerflow.session import in_python, share_package, store

WORDS, PAIRS = 1 << 22, 1 << 20
#: Training tokens for each part of the filter, which bounds the memory of a task, and parts that any filter has.
PART_TOKENS, FEWEST_PARTS = 1 << 22, 48
#: What a word keeps for followers that training did not show after it.
STEADY, SHARE = 10.0, 1.0

#: Quantised counts: exact up to 8, then about a quarter apart.
STEPS = [1]
while STEPS[-1] < 1 << 50:
    STEPS.append(max(STEPS[-1] + 1, int(STEPS[-1] * 1.25)))
STEPS = np.array([0, *STEPS])

END = np.uint64(0x5DEECE66D1234567)
#: Factors travel as 16-bit logarithms, this many steps to a doubling.
FINE = 512


class Filter:
    """A Bloom filter of (key, number) entries; reads back how many numbers each key has."""

    def __init__(self, bits: np.ndarray, probes: int):
        self.bits, self.probes = bits, probes

    @classmethod
    def holding(cls, keys: np.ndarray, levels: np.ndarray, bits_each: int, probes: int) -> Filter:
        size = int(levels.sum()) * bits_each // 8 + 1
        held = np.zeros(size * 8, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            first, step = cls._start(keys, level)
            for probe in range(probes):
                held[cls._place(first, step, probe, len(held))] = True
        return cls(np.packbits(held, bitorder="little"), probes)

    @staticmethod
    def _start(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        first = joined(keys, np.uint64(level))
        return first, scrambled(first) | np.uint64(1)

    @staticmethod
    def _place(first: np.ndarray, step: np.ndarray, probe: int, size: int) -> np.ndarray:
        return (((first + step * np.uint64(probe)) >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), dtype=np.int64)
        left = np.arange(len(keys))
        while len(left):
            first, step = self._start(keys[left], int(out[left[0]]) + 1)
            for probe in range(self.probes):
                place = self._place(first, step, probe, len(self.bits) * 8)
                held = (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                left, first, step = left[held], first[held], step[held]
            out[left] += 1
        return out


class Vocabulary:
    """Frequent words with their counts; all other words share the last place."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        self.words, self.total = words[order], total
        self.scale = total + 0.5 * (distinct + 1)
        self.counts = np.append(counts[order], total - counts.sum())
        self.alone = (np.append(counts[order] + 0.5, self.counts[-1] + 0.5 * (distinct - len(words) + 1))) / self.scale
        self.parts = total // PART_TOKENS + FEWEST_PARTS

    def places(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(tokens), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, len(self.words))

    def pairs(self, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A key for each pair: the part of the filter in the upper half, 32 bits of hash in the lower."""
        both = joined(before.astype(np.uint64), at.astype(np.uint64))
        return ((both & np.uint64(0xFFFFFFFF)) % np.uint64(self.parts) << np.uint64(32)) | (both >> np.uint64(32))


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, each text closed by END, and the number of tokens of each text."""
    words, counts = hashed(texts, lower=True)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in chunks(batches, 8 * CHUNK):
        words, times = np.unique(_tokens(texts)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])


def _pair_counts(shared):
    """Counts of neighbouring words, packed by part of the filter."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for (texts,) in chunks(batches, 8 * CHUNK):
            at = vocabulary.places(_tokens(texts)[0])
            before = np.concatenate((vocabulary.places(np.array([END])), at[:-1]))
            keys, times = np.unique(vocabulary.pairs(before, at), return_counts=True)
            part = (keys >> np.uint64(32)).astype(np.int32)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]]), packed(keys.astype(np.uint32), cuts), packed(times.astype(np.uint32), cuts)],
                ["part", "keys", "times"])
    return rows


def _filter_part(total: int):
    """Build one part of the filter; the few frequent pairs are handed out instead."""
    def build(table: pa.Table) -> pa.Table:
        keys, at = np.unique(unpacked(table.column("keys"), np.uint32), return_inverse=True)
        n = np.bincount(at, weights=unpacked(table.column("times"), np.uint32)).astype(np.int64)
        part = table.column("part")[0].as_py()
        keys = keys.astype(np.uint64) | np.uint64(part << 32)
        levels = np.searchsorted(STEPS, n, side="right") - 1
        often = n * PAIRS >= total
        bits = Filter.holding(keys[~often], levels[~often], 15, 10).bits
        return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary()),
                         "often": pa.array([keys[often].tobytes()], pa.binary()),
                         "levels": pa.array([levels[often].astype(np.uint8).tobytes()], pa.binary())})
    return build


def train(documents: DataFrame) -> tuple[Vocabulary, tuple[Filter, int], DataFrame]:
    """Frequent words, the filter of frequent pairs with its lowest step, and a table by part.

    The table holds each part's filter and its rare words: ``part, bits, word, n``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = store(in_python(texts, _word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                  "vocabulary")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    usual = F.col("n") * WORDS >= total
    frequent = words.where(usual).toArrow()
    vocabulary = Vocabulary(frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy(),
                            total, distinct)
    counted = in_python(texts, _pair_counts(spark.sparkContext.broadcast(vocabulary)),
                        "part int, keys binary, times binary")
    parts = store(counted.groupBy("part").applyInArrow(
        _filter_part(total), "part int, bits binary, often binary, levels binary"), "filter-parts")
    often = parts.select("often", "levels").toArrow()
    levels = unpacked(often.column("levels"), np.uint8).astype(np.int64)
    lowest = int(levels.min(initial=255)) - 1
    top = Filter.holding(unpacked(often.column("often"), np.uint64), levels - lowest, 24, 16)
    rare = words.where(~usual).select(F.pmod("word", F.lit(vocabulary.parts)).cast("int").alias("part"),
                                      F.lit(None).cast("binary").alias("bits"), "word", "n")
    by_part = parts.select("part", "bits", F.lit(None).cast("long").alias("word"), F.lit(None).cast("long").alias("n"))
    return vocabulary, (top, lowest), by_part.union(rare)


_TEXT = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
_OWN = "block long, text int, " + _TEXT
_ASKED = "part int, keys binary, factors binary, texts binary, words binary, word_texts binary, " + _OWN
_ANSWERED = "texts binary, gains binary, word_texts binary, known binary, alone binary, " + _OWN


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _blank(schema: str, rows: int) -> list[pa.Array]:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64()}
    return [pa.nulls(rows, kinds[c.split()[1]]) for c in schema.split(", ")]


def _asked(part: np.ndarray, parts: int, *columns: np.ndarray) -> list[pa.Array]:
    """Columns packed by part, one value for every part."""
    part = part.astype(np.uint16 if parts < 1 << 16 else np.int64)  # short numbers sort fast
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return [packed(c[order], cuts) for c in columns]


def _scored(shared):
    """For each block of texts: their sums over what this task knows, and what to look up in each part."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (top, lowest) = shared.value
        counts, alone, parts = vocabulary.counts, vocabulary.alone, vocabulary.parts
        block = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for ids, held_out, texts in chunks(batches, 4 * CHUNK):
            tokens, lengths = _tokens(texts)
            first = np.cumsum(lengths) - lengths
            text = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            at = vocabulary.places(tokens)
            before = np.concatenate((vocabulary.places(np.array([END])), at[:-1]))
            rare = at == len(vocabulary.words)
            spare = STEADY + SHARE * counts[before]
            score = np.log10(spare * alone[at] / (counts[before] + spare))
            score[rare] -= np.log10(alone[-1])
            keys = vocabulary.pairs(before, at)
            level = top.levels(keys)
            hit = level > 0
            factor = 1 / (spare * alone[at])
            score[hit] += np.log10(1 + STEPS[level[hit] + lowest] * factor[hit])
            keys, factor = keys[~hit], np.rint((np.log2(factor[~hit]) + 64) * FINE).astype(np.uint16)
            questions = _asked((keys >> np.uint64(32)).astype(np.int64), parts, keys.astype(np.uint32), factor, text[~hit])
            unknown = tokens[rare].view(np.int64)
            questions += _asked(np.mod(unknown, parts), parts, unknown, text[rare])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)), *questions, pa.array(np.full(parts, block)),
                 *_blank("text int, " + _TEXT, parts)], _names(_ASKED))
            own = np.arange(len(ids), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own % parts, pa.int32()), *[pa.nulls(len(ids), pa.binary())] * 5,
                 pa.array(np.full(len(ids), block)), pa.array(own), pa.array(ids, pa.int64()),
                 pa.array(held_out, pa.bool_()), pa.array(lengths),
                 pa.array(np.add.reduceat(~rare, first, dtype=np.int64)),
                 pa.array(np.add.reduceat(np.where(rare, 0.0, np.log10(alone[at])), first)),
                 pa.array(np.add.reduceat(score, first))], _names(_ASKED))
            block += 1
    return rows


def _summed(texts: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The texts that occur, and the sum of each of the values over them."""
    of, where = np.unique(texts, return_inverse=True)
    return [of.astype(np.uint32), *(np.bincount(where, v, len(of)).astype(np.float64) for v in values)]


def _answers(scale: float):
    """Look up the pairs and words that were sent to one part; the texts' own rows pass through."""
    def rows(part: pa.Table, asked: pa.Table) -> pa.Table:
        own = asked.filter(pc.is_valid(asked.column("text"))).select(_names(_OWN))
        asked = asked.filter(pc.is_null(asked.column("text")))
        bits = unpacked(part.column("bits"), np.uint8)
        known = part.filter(pc.is_valid(part.column("word"))).sort_by("word")
        words, times = known.column("word").to_numpy(), known.column("n").to_numpy()
        sums = []
        for keys, factors, texts, rare, rare_texts in zip(*(asked.column(c).to_pylist() for c in (
                "keys", "factors", "texts", "words", "word_texts")), strict=True):
            texts, gain = np.frombuffer(texts, np.uint32), np.zeros(len(texts) // 4)
            if len(bits):
                which = np.uint64(part.column("part")[0].as_py() << 32)
                level = Filter(bits, 10).levels(np.frombuffer(keys, np.uint32).astype(np.uint64) | which)
                gain = np.log10(1 + STEPS[level] * np.exp2(np.frombuffer(factors, np.uint16) / FINE - 64))
            rare, n = np.frombuffer(rare, np.int64), np.zeros(len(rare) // 8, dtype=np.int64)
            if len(words):
                at = np.minimum(np.searchsorted(words, rare), len(words) - 1)
                n = np.where(words[at] == rare, times[at], 0)
            sums.append([c.tobytes() for c in (
                *_summed(texts[gain > 0], gain[gain > 0]),
                *_summed(np.frombuffer(rare_texts, np.uint32), n > 0, np.log10((n + 0.5) / scale)))])
        columns = [pa.array(c, pa.binary()) for c in zip(*sums, strict=True)] or _blank(_ANSWERED, 0)[:5]
        names = _names(_ANSWERED)
        answers = pa.table([*columns, asked.column("block"), *_blank("text int, " + _TEXT, len(sums))], names)
        return pa.concat_tables([answers, pa.table(
            [*[pa.nulls(len(own), pa.binary())] * 5, *own.columns], names)])
    return rows


def _totals(table: pa.Table) -> pa.Table:
    """Add the answers of all parts to the texts of one block."""
    own = table.filter(pc.is_valid(table.column("text"))).sort_by("text")
    texts, rare = (unpacked(table.column(c), np.uint32) for c in ("texts", "word_texts"))
    gains, known, alone = (unpacked(table.column(c), np.float64) for c in ("gains", "known", "alone"))
    base = np.bincount(rare, alone, len(own))
    n_known = own.column("n_known").to_numpy() + np.bincount(rare, known, len(own)).astype(np.int64)
    return pa.table([*own.select(["doc_id", "held_out", "n_tokens"]).columns, pa.array(n_known),
                     pa.array(own.column("base").to_numpy() + base),
                     pa.array(own.column("score").to_numpy() + base + np.bincount(texts, gains, len(own)))],
                    _names(_TEXT))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    log10 probabilities of the whole text, word by word and by the model.
    """
    spark = documents.sparkSession
    marked = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    vocabulary, top, parts = train(marked.where("NOT held_out"))
    texts = marked.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    asked = in_python(texts, _scored(spark.sparkContext.broadcast((vocabulary, top))), _ASKED)
    share_package(spark)
    answers = parts.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(_answers(vocabulary.scale), _ANSWERED)
    return answers.groupBy("block").applyInArrow(_totals, _TEXT).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")
