r"""Remove passages that an earlier document already holds.

A window is a run of consecutive words of one document.  Every word covered by
a window that also occurs in a document with a smaller id goes; windows are
judged on the input, not on what is left.

Windows are matched by recompression.  Rounds replace runs of one symbol, then
pairs of neighbouring symbols, by new symbols whose names are hashes of what
they stand for.  Names depend on nothing else, so every executor gives equal
text equal names without a shared dictionary, and equal windows get equal
symbols except near their ends.  Each window is filed under the highest symbol
that lies safely inside it: a stretch of about ten words.  Windows under one
shared symbol are then compared by hashes of all their words.  A symbol and the
windows around it travel as one row (text that repeats itself over and over is one
symbol, and so one row), so the shuffle carries about eight bytes a
word.

A passage that very many documents share would bring all of them to one task.
Symbols are counted first, therefore.  The windows around frequent ones are dealt
out evenly, and the smallest document id of each window is found by an
aggregation that starts where the windows lie.

Texts that are NULL or shorter than the window lose nothing.  A document
without id is neither cut nor a source of cuts.  Rows that repeat an id are
judged one by one, and never against each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import touched
from ledgerflow.llm.words import chunks, hashed, joined, packed, powers, scrambled
from ledgerflow.session import in_python, store

_STEP = np.uint64(0xE7037ED1A0B428DB)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_TOP = np.uint64(63)
#: Symbols are counted by hash slot.
_SLOTS = 1 << 16
#: Symbols in slots with more than this share of all rows are frequent.
FREQUENT = 1 / 1024


def window_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A hash of the ``window`` words from each start, whatever stands before them."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_STEP, len(words)), dtype=np.uint64)))
    return scrambled((sums[starts + window] - sums[starts]) * powers(_BACK, len(words))[starts])


def inner_symbols(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For the window from each start: name of the highest symbol safely inside it.

    ``low`` and ``high`` bound the symbols of a window whose extent does not
    depend on words outside it.  A symbol at either end that could have been
    joined with an outside neighbour is given up.
    """
    low, high = starts, starts + window
    symbols, name = words, words[starts]
    alive = np.arange(len(starts))
    turn = 0
    while len(alive):
        if turn == 0:
            new = np.concatenate(([True], symbols[1:] != symbols[:-1]))
            inner_low, inner_high = 1, 1
        else:
            right = scrambled(symbols + np.uint64(turn)) >> _TOP == 1
            new = np.ones(len(symbols), dtype=bool)
            new[1:] = right[:-1] | ~right[1:]
            inner_low, inner_high = right[low], ~right[high - 1]
        group = np.cumsum(new) - 1
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(symbols)))
        if turn == 0:
            # the runs at both ends of a window may go on outside it
            low, high = group[low] + inner_low, group[high - 1] + 1 - inner_high
            merged = np.where(length > 1, joined(symbols[begin], length.astype(np.uint64)), symbols[begin])
        else:
            left_in, right_in = low + inner_low, high - 1 - inner_high
            some = left_in <= right_in
            low = np.where(some, group[np.minimum(left_in, len(group) - 1)], 1)
            high = np.where(some, group[right_in] + 1, 0)
            after = symbols[np.minimum(begin + 1, len(symbols) - 1)]
            merged = np.where(length > 1, joined(symbols[begin], after), symbols[begin])
        symbols = merged
        left = low < high
        alive, low, high = alive[left], low[left], high[left]
        name[alive] = symbols[low]
        turn += 1
    return name


def _windows(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """All windows of some texts: words, first word of each text, text and start of each window, its symbol,
    and where among the windows a new symbol or text begins."""
    words, lengths = hashed(texts)
    first = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths - window + 1, 0)
    doc = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(doc)) + (first - (np.cumsum(counts) - counts))[doc]
    name = inner_symbols(words, starts, window) if len(doc) else words[:0]
    new = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1]))[:len(name)])
    return words, first, doc, starts, name, new


def _slot(symbols: np.ndarray) -> np.ndarray:
    return (symbols % np.uint64(_SLOTS)).astype(np.int64)


def _symbol_counts(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, dtype=np.int64)
        for (texts,) in chunks(batches):
            *_, name, new = _windows(texts, window)
            counts += np.bincount(_slot(name[new]), minlength=_SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])
    return rows


def _frequent_slots(texts: DataFrame, window: int) -> np.ndarray:
    """For each slot, whether its symbols are frequent; the driver gets one number for each slot."""
    counts = in_python(texts.select("text"), _symbol_counts(window), "slot long, n long")
    counts = counts.groupBy("slot").agg(F.sum("n").alias("n")).collect()
    least = FREQUENT * sum(r["n"] for r in counts)
    frequent = np.zeros(_SLOTS, dtype=bool)
    frequent[[r["slot"] for r in counts if r["n"] > least]] = True
    return frequent


def _filed_windows(window: int, frequent: np.ndarray):
    """Rows of windows under one symbol; those of frequent symbols are dealt out by document instead."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, twins, texts in chunks(batches):
            words, first, doc, starts, name, new = _windows(texts, window)
            if not len(new):
                continue
            hashes = packed(window_hashes(words, starts, window), np.append(new, len(name)))
            doc, name = doc[new], name[new]
            ids, spread = np.array(docs, np.int64)[doc], frequent[_slot(name)]
            name = np.where(spread, joined(name, ids.view(np.uint64)), name)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(ids), pa.array(np.array(twins, np.int64)[doc]),
                 pa.array((starts[new] - first[doc]).astype(np.int32)), hashes, pa.array(spread)],
                ["symbol", "doc_id", "twin", "start", "hashes", "spread"])
    return rows


def _single_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """One row for each window."""
    docs, twins, starts = (batch.column(k).to_numpy() for k in (1, 2, 3))
    hashes = batch.column(4).to_pylist()
    counts = np.fromiter(map(len, hashes), dtype=np.int64, count=len(hashes)) // 8
    row = np.repeat(np.arange(len(counts)), counts)
    first = (starts[row] + np.arange(len(row)) - (np.cumsum(counts) - counts)[row]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[row]), pa.array(twins[row]), pa.array(first), pa.array(first + np.int32(window)),
         pa.array(np.frombuffer(b"".join(hashes), dtype=np.int64))], ["doc_id", "twin", "first", "last", "hash"])


def _known_windows(window: int):
    """Over rows sorted by symbol and document: stretches of words that an earlier document has.

    Windows of frequent symbols come out one by one with their hash, known or not.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, now_doc, known, fresh = None, None, set(), []
        for batch in batches:
            spread = batch.column(5)
            if spread.true_count:
                yield _single_windows(batch.filter(spread), window)
                batch = batch.filter(pc.invert(spread))
                if not len(batch):
                    continue
            symbols, docs = (batch.column(k).to_numpy() for k in (0, 1))
            twins, starts, hashes = (batch.column(k) for k in (2, 3, 4))
            edge = np.concatenate(([True], symbols[1:] != symbols[:-1]))
            alone = edge & np.append(edge[1:], False)  # the last symbol may go on in the next batch
            alone[0] &= now is None or symbols[0] != now
            found = []
            for i in np.flatnonzero(~alone).tolist():
                if symbols[i] != now:
                    now, now_doc, known, fresh = symbols[i], docs[i], set(), []
                elif docs[i] != now_doc:
                    known.update(*fresh)
                    now_doc, fresh = docs[i], []
                own = np.frombuffer(hashes[i].as_buffer(), dtype=np.uint64).tolist()
                fresh.append(own)
                if known:
                    hit = np.fromiter((x in known for x in own), dtype=np.int8, count=len(own))
                    if hit.any():
                        steps = np.diff(np.concatenate(([0], hit, [0])))
                        first = starts[i].as_py()
                        found += [(docs[i], twins[i].as_py(), first + a, first + b - 1 + window) for a, b in
                                  zip(np.flatnonzero(steps == 1).tolist(), np.flatnonzero(steps == -1).tolist(),
                                      strict=True)]
            if found:
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(found), pa.int64())],
                                                 ["doc_id", "twin", "first", "last", "hash"])
    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, stretches = [], batch.column(2)
        first, last = (stretches.flatten().field(k).to_numpy() for k in (0, 1))
        ends = np.cumsum(pc.fill_null(pc.list_value_length(stretches), 0).to_numpy()).tolist()
        for key, text, a, b in zip(*(c.to_pylist() for c in batch.columns[:2]), [0, *ends[:-1]], ends, strict=True):
            words = text.split()
            cover = np.bincount(first[a:b], minlength=len(words) + 1) - np.bincount(last[a:b], minlength=len(words) + 1)
            keep = np.cumsum(cover[:-1]) == 0
            removed = len(words) - int(keep.sum())
            kept = b" ".join([words[i] for i in np.flatnonzero(keep).tolist()] if removed else words)
            out.append((key, len(words), removed, kept))
        columns = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
            ["doc_id", "n_words", "n_removed", "kept"])


def _hashed_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches):
        digests = [hashlib.sha256(kept).hexdigest() for kept in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(digests, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_stretches(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, twin, first, last``: stretches of words that an earlier document holds.

    ``documents`` has doc_id and text.  ``twin`` tells rows apart that repeat an id.
    """
    texts = _texts(documents).where(F.col("doc_id").isNotNull())
    filed = in_python(
        texts.select("doc_id", "twin", "text"), _filed_windows(window, _frequent_slots(texts, window)),
        "symbol long, doc_id long, twin long, start int, hashes binary, spread boolean")
    found = store(in_python(filed.repartition("symbol").sortWithinPartitions("symbol", "doc_id"), _known_windows(window),
                            "doc_id long, twin long, first int, last int, hash long"), "windows")
    frequent = found.where("hash IS NOT NULL")
    earliest = frequent.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    # written first, so that Spark broadcasts it if it is small and otherwise may split windows with many rows
    earliest = store(earliest.where("earliest < latest"), "earliest")
    again = frequent.join(earliest, "hash").where("doc_id > earliest")
    stretch = ["doc_id", "twin", "first", "last"]
    return found.where("hash IS NULL").select(stretch).union(again.select(stretch))


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce(documents["text"], F.lit(""))
    return documents.select("doc_id", F.xxhash64(text).alias("twin"), text.cast("binary").alias("text"))


def without_repeats(documents: DataFrame, window: int = 50, texts: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the words kept, joined by one blank.

    The kept words are a text column ``kept``, or with ``texts=False`` only
    their SHA-256 in ``kept_sha256``.
    """
    stretches = store(repeated_stretches(documents, window), "repeats")
    by_row = stretches.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
    maybe, clean = touched(_texts(documents), stretches, "doc_id")
    joined_rows = maybe.join(by_row, ["doc_id", "twin"], "left").select("doc_id", "text", "stretches")
    nothing = F.lit(None).cast("array<struct<first:int,last:int>>")
    clean = clean.select("doc_id", "text", nothing.alias("stretches"))
    step, column = (_cut, "kept binary") if texts else (_hashed_cut, "kept_sha256 string")
    schema = f"doc_id long, n_words long, n_removed long, {column}"
    out = in_python(joined_rows, step, schema).union(in_python(clean, step, schema))
    return out.withColumn("kept", F.col("kept").cast("string")) if texts else out
