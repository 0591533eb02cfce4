r"""Find benchmark passages in documents with a suffix automaton.

Benchmark items are normalised to words: A to Z count as a to z, and every
ASCII character that is neither a letter nor a digit separates words.  One
generalised automaton holds all items.  Streaming a document through it gives,
at every word, the longest run ending there that some item contains.  Where
that run reaches the window length, its last words are hit.  An item with fewer
words than the window is itself one window.

Items without words, and NULL texts, match nothing; a NULL item id is reported
as an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import chunks
from ledgerflow.session import in_python, store

#: Words of benchmark items in one automaton; this bounds what is collected and broadcast at a time.
BLOCK_WORDS = 150_000

#: Word characters in the normalised sense, for cutting texts.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_TABLE = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


class Automaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            size = min(window, len(words))
            for state, matched in self._ends(words):
                if matched >= size == window:
                    self.items.setdefault(self._holding(state, window), set()).add(name)
            if 0 < size < window:
                self.short.setdefault(self._holding(state, size), []).append((size, name))
        self.has_short = [False] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.has_short[state] = state in self.short or (state > 0 and self.has_short[self.link[state]])

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _state(self, follow: dict[bytes, int], length: int) -> int:
        self.next.append(follow)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the runs of ``known`` that end ``last`` + ``word`` a state of their own."""
        state = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[state], self.link[known] = self.link[known], state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _ends(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """State and length of the longest known run ending at each word."""
        follow, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            ahead = follow[state].get(word)
            while ahead is None and state:
                state = link[state]
                matched = length[state]
                ahead = follow[state].get(word)
            if ahead is not None:
                state = ahead
                matched += 1
            yield state, matched

    def _holding(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words are hit, and the items whose windows occur."""
        hit, found = np.zeros(len(words), dtype=bool), set()
        window, has_short = self.window, self.has_short
        for at, (state, matched) in enumerate(self._ends(words)):
            if matched >= window:
                hit[at + 1 - window:at + 1] = True
                found |= self.items[self._holding(state, window)]
            if has_short[state]:
                while state > 0:
                    for size, name in self.short.get(state, ()):
                        if matched >= size:
                            hit[at + 1 - size:at + 1] = True
                            found.add(name)
                    state = self.link[state]
                    matched = self.length[state]
        return hit, found


def _scan(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for ids, twins, texts in chunks(batches):
            out = []
            for doc, twin, text in zip(ids, twins, texts, strict=True):
                words = normal_words(text)
                hit, found = automaton.find(words)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).tolist()
                out.append((doc, twin, len(words), edges, sorted(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                    pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())), strict=True)],
                ["doc_id", "twin", "n_words", "edges", "items"])
    return rows


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One list of edges from the lists that several automata gave for a document."""
    for batch in batches:
        edges = []
        for n, lists in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            hit = np.zeros(n + 2, dtype=np.int8)
            for found in lists:
                for a, b in zip(found[::2], found[1::2], strict=True):
                    hit[a + 1:b + 1] = 1
            edges.append(np.flatnonzero(np.diff(hit)).tolist())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(edges, pa.list_(pa.int32())), batch.column(4)],
                                         batch.schema.names[:3] + ["edges", "items"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, twin, n_words, edges, items`` per document.

    ``edges`` holds the first word of each hit stretch and the word after its
    end, in turn; ``items`` the sorted ids of the items found.  ``twin`` is a
    hash of the text.  A benchmark of more than BLOCK_WORDS words is searched in
    blocks, one automaton after the other.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = int(size // BLOCK_WORDS) + 1
    text = F.coalesce(documents["text"], F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("twin"), text.cast("binary").alias("text"))
    schema = "doc_id long, twin long, n_words long, edges array<int>, items array<string>"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(
            Automaton([(r.item_id, normal_words(bytes(r.text))) for r in rows], window))
        hits = in_python(texts, _scan(shared), schema)
        if blocks == 1:
            return hits
        found.append(store(hits, "benchmark-hits"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    grouped = every.groupBy("doc_id", "twin", "n_words").agg(
        F.collect_list("edges").alias("edges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sequence(F.lit(1), (F.count(F.lit(1)) / blocks).cast("int")).alias("copies"))
    merged = in_python(grouped.withColumn("copy", F.explode("copies")).drop("copies", "copy"), _merged, schema)
    return merged


def _cut(text: bytes, edges: list[int], most: float) -> bytes | None:
    """The text without its hit stretches, or None if they make up more than ``most`` of its words."""
    spans = [m.span() for m in _WORD.finditer(text)]
    if sum(edges[1::2]) - sum(edges[::2]) > most * len(spans):
        return None
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at:spans[a][0]])
        at = spans[b - 1][1]
    return b"".join([*kept, text[at:]])


def _cleaned(most: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(text, edges, most) for text, edges in zip(
                batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(),
                strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.binary())],
                                             batch.schema.names[:-1])
    return rows


def without_hits(documents: DataFrame, benchmark: DataFrame, window: int, most: float) -> DataFrame:
    """``documents`` with benchmark passages cut out of their texts, all columns kept.

    A document of whose words more than the share ``most`` is hit goes as a
    whole.  Where there is a column ``n_chars``, cut texts get a new count.
    Documents without hits stay as they are, also those with NULL text.
    """
    hits = store(benchmark_hits(documents, benchmark, window).where(F.size("edges") > 0)
                 .select("doc_id", "twin", "edges").dropDuplicates(["doc_id", "twin"]), "benchmark-cuts")
    names = [f"_{k}" for k in range(len(documents.columns))]
    columns = documents.columns
    at = {c.lower(): n for c, n in zip(columns, names, strict=True)}
    rows = documents.toDF(*names)
    rows = rows.withColumn("twin", F.xxhash64(F.coalesce(at["text"], F.lit(""))))
    same = rows[at["doc_id"]].eqNullSafe(hits["doc_id"]) & (rows["twin"] == hits["twin"])
    clean = rows.join(hits, same, "left_anti").select(*names)
    found = rows.join(hits, same).select(*names, F.col(at["text"]).cast("binary").alias("body"), "edges")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    cut = in_python(found, _cleaned(most), f"{schema}, body binary").where("body IS NOT NULL")
    cut = cut.withColumn(at["text"], F.col("body").cast("string")).drop("body")
    if "n_chars" in at:
        cut = cut.withColumn(at["n_chars"], F.char_length(at["text"]).cast(rows.schema[at["n_chars"]].dataType))
    return cut.union(clean).toDF(*columns)
