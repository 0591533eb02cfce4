r"""Align the tokens of two tokenizers on the bytes of the same texts.

Tokenizer A is a byte-level BPE of the tokenizers library and reads each text after one
space; tokenizer B is a sentencepiece model, which adds that space itself.  Their own
spans, character offsets of A and the spans of B's proto, are coarse cuts: tokens that
share a multibyte character and byte-fallback tokens have no span of their own.  A cut
that does not hold exactly the token's decoded bytes is moved to where they end.

Byte offsets at which both have a cut divide a text into groups; tokens whose bytes
overlap are linked.  A pair of ids counts once for every document in which it is linked.

Neither vocabulary has tokens that reach from a word into the space after it, so texts
are cut before single spaces, and workers remember how each piece aligns.

Texts that are NULL or empty, or whose tokens do not spell the text again, have no
tokens.  Control strings such as ``</s>`` are plain text.  Repeated ids are
documents of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerflow.llm.words import CHUNK, chunks, packed, unpacked
from ledgerflow.session import in_python, share_package, store

#: Pieces that a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Pieces that are encoded together.
RUN = 64
#: Id pairs are counted in this many parts; so many of them are broadcast at a time.
PARTS, BROADCAST = 64, 1 << 22

_WORD_END = re.compile(r"(?<=\S) (?=\S)")
_LINKS = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs binary, times binary")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and all others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def cuts(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end: their span's end if it fits their bytes, else where these end."""
    starts = np.cumsum(sizes) - sizes
    return np.where(spans - starts == sizes, spans, starts + sizes)


class Aligner:
    """Both tokenizers, and how the pieces seen so far align."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        letters = _byte_of_letter()
        self.bytes_a = {i: bytes(letters[c] for c in token) for token, i in self.a.get_vocab().items()}
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.sizes_b = np.array([len(data) for data in self.bytes_b])
        #: Each id of A and then of B as groups show it: within a group, and as the last of its tokenizer there.
        self.written = np.array([f"{i}{end}" for n, ends in ((len(self.sizes_a), ",|"), (len(pieces), ",;"))
                                 for i in range(n) for end in ends], dtype=object)
        self.pairs = len(self.sizes_a) * len(pieces)
        self.known: dict[str, tuple] = {}

    def learn(self, pieces: list[str]) -> None:
        """Align pieces of texts, each of which follows a space.

        A piece is known by its numbers of A tokens, B tokens and groups, the groups as
        text and the linked pairs, or by nothing if its tokens do not spell it.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for start in range(0, len(new), 4096):
            self._learn(new[start:start + 4096])

    def _encoded(self, pieces: list[str]) -> Iterator[tuple]:
        """Encode pieces in runs, which takes much less time than one by one.

        Gives the pieces of a run, their text, A's tokens and B's.  A run that its tokens
        do not spell is halved, until the piece at fault is alone and known by nothing.
        """
        joined = [p for p in pieces if p and p == p.strip()]
        runs = [joined[i:i + RUN] for i in range(0, len(joined), RUN)]
        runs += [[p] for p in pieces if not p or p != p.strip()]
        while runs:
            texts, halves = [" ".join(run) for run in runs], []
            encoded = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
            for run, text, a, b in zip(runs, texts, encoded, self.b.encode(texts, return_type="proto"), strict=True):
                data, own_a, tokens = b" " + text.encode(), a.ids, b.pieces
                own_b = [t.id for t in tokens]
                if (b"".join(map(self.bytes_a.__getitem__, own_a)) == data
                        and b"".join(map(self.bytes_b.__getitem__, own_b)) == data):
                    yield run, data, own_a, own_b, [end for _, end in a.offsets], [t.end for t in tokens]
                elif len(run) == 1:
                    self.known[run[0]] = ()
                else:
                    halves += [run[:len(run) // 2], run[len(run) // 2:]]
            runs = halves

    def _learn(self, pieces: list[str]) -> None:
        spelt = list(self._encoded(pieces))
        if not spelt:
            return
        # All runs are laid end to end, so that numpy cuts them at once.
        runs, datas, own_a, own_b, ends_a, ends_b = zip(*spelt, strict=True)
        names = list(chain.from_iterable(runs))
        ids_a, ids_b = (np.array(list(chain.from_iterable(own))) for own in (own_a, own_b))
        byte_of = np.append(np.flatnonzero(np.frombuffer(b"".join(datas), np.uint8) & 0xC0 != 0x80),
                            sum(map(len, datas)))
        ends = np.cumsum([len(p) + 1 for p in names])
        starts = np.append(0, ends)[np.cumsum([0, *map(len, runs[:-1])])]
        ends = byte_of[ends]
        cuts_a = cuts(byte_of[np.repeat(starts, [len(own) for own in own_a]) + list(chain.from_iterable(ends_a))],
                      self.sizes_a[ids_a])
        cuts_b = cuts(np.repeat(byte_of[starts], [len(own) for own in own_b]) + 1 + list(chain.from_iterable(ends_b)),
                      self.sizes_b[ids_b])
        # The bytes between two neighbouring cuts of either tokenizer belong to one token of each.
        parts, common = np.union1d(cuts_a, cuts_b), np.intersect1d(cuts_a, cuts_b)
        links = (ids_a.astype(np.uint64)[np.searchsorted(cuts_a, parts)] * np.uint64(len(self.bytes_b))
                 + ids_b.astype(np.uint64)[np.searchsorted(cuts_b, parts)]).tobytes()
        # Within a group A's tokens are written before B's; the last of each ends in another sign.
        group_a, group_b = np.searchsorted(common, cuts_a), np.searchsorted(common, cuts_b)
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        written[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = 2 * ids_a + (common[group_a] == cuts_a)
        written[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = (
            2 * len(self.sizes_a) + 2 * ids_b + (common[group_b] == cuts_b))
        groups = self.written[written].tolist()
        to_a, to_b, to_group, to_link = (np.searchsorted(c, ends, "right") for c in (cuts_a, cuts_b, common, parts))
        token = link = 0
        for piece, n_a, n_b, n_groups, to_token, end in zip(
                names, *(np.diff(c, prepend=0).tolist() for c in (to_a, to_b, to_group)),
                (to_a + to_b).tolist(), (8 * to_link).tolist(), strict=True):
            self.known[piece] = (n_a, n_b, n_groups, "".join(groups[token:to_token])[:-1], links[link:end])
            token, link = to_token, end


@cache
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _linked(shared):
    """Align whole texts; keep each document's linked pairs and how often it links them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        kind = np.uint32 if aligner.pairs < 1 << 32 else np.uint64
        row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        for ids, texts in chunks(batches, 4 * CHUNK):
            pieces = [_WORD_END.split(t) for t in texts]
            places: dict[str, int] = {}
            at = np.array([places.setdefault(p, len(places)) for p in chain.from_iterable(pieces)])
            aligner.learn(list(places))
            found = [aligner.known[p] or (0, 0, 0, "", b"") for p in places]
            spelt = np.array([bool(aligner.known[p]) for p in places])
            counts = np.array([f[:3] for f in found], dtype=np.int64)
            links = np.frombuffer(b"".join(f[4] for f in found), dtype=np.uint64)
            ends = np.cumsum([len(f[4]) // 8 for f in found])
            sizes = np.diff(ends, prepend=0)
            lengths = np.array([len(p) for p in pieces])
            starts = np.cumsum(lengths) - lengths
            whole = np.logical_and.reduceat(spelt[at], starts) & np.array([bool(t) for t in texts])
            n = np.add.reduceat(counts[at], starts) * whole[:, None]
            text_of = np.repeat(np.arange(len(texts)), lengths)
            at_whole, text_of = at[whole[text_of]], text_of[whole[text_of]]
            each = sizes[at_whole]
            shift = np.repeat((ends - sizes)[at_whole] - (np.cumsum(each) - each), each)
            linked = links[np.arange(len(shift)) + shift]
            n_links = np.bincount(np.repeat(text_of, each), minlength=len(texts))
            keys, times = np.unique(np.repeat(text_of, each).astype(np.uint64) * np.uint64(aligner.pairs) + linked,
                                    return_counts=True)
            per_text = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(aligner.pairs))
            groups = [found[i][3] for i in at.tolist()]
            digests = [hashlib.sha256(";".join(groups[s:s + k]).encode()).hexdigest() if w else ""
                       for s, k, w in zip(starts.tolist(), lengths.tolist(), whole.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(ids))), pa.array(ids, pa.int64()), *(pa.array(c) for c in n.T.copy()),
                 pa.array(n_links), pa.array(digests), packed((keys % np.uint64(aligner.pairs)).astype(kind), per_text),
                 packed(times.astype(np.uint32), per_text)], [c.split()[0] for c in _LINKS.split(", ")])
            row += len(ids)
    return rows


def _documents_of_pairs(kind, size_b: int):
    """In how many of a task's documents each pair is linked, packed by parts of A's ids."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(unpacked(batch.column(0), kind), return_counts=True)
            part = (pairs // kind(size_b) % kind(PARTS)).astype(np.uint8)
            order = np.argsort(part, kind="stable")
            starts = np.searchsorted(part[order], np.arange(PARTS + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(PARTS, dtype=np.int32)), packed(pairs[order], starts),
                 packed(n[order].astype(np.int64), starts)], ["part", "pairs", "n"])
    return rows


def _pair_counts(kind, size_b: int):
    """Add up the documents of one part's pairs; mark the most frequent pairs of each A id."""
    def build(table: pa.Table) -> pa.Table:
        pairs, at = np.unique(unpacked(table.column("pairs"), kind), return_inverse=True)
        n = np.bincount(at, unpacked(table.column("n"), np.int64), len(pairs)).astype(np.int64)
        best = np.zeros(0, dtype=bool)
        if len(pairs):
            ids = pairs // kind(size_b)
            starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            best = n == np.repeat(np.maximum.reduceat(n, starts), np.diff(np.append(starts, len(ids))))
        return pa.table([table.column("part")[:1], pa.array([len(pairs)]),
                         *(pa.array([c.tobytes()], pa.binary()) for c in (pairs, n, best))],
                        ["part", "size", "pairs", "n", "best"])
    return build


def _weighed(shared, kind):
    """Sums over the links of each document whose pairs are in the broadcast counts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            sizes = np.array([len(v) // np.dtype(kind).itemsize for v in batch.column(1).to_pylist()], dtype=np.int64)
            pairs, times = unpacked(batch.column(1), kind), unpacked(batch.column(2), np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times *= known[at] == pairs
            sums = [np.concatenate(([0], np.cumsum(v))) for v in (times * best[at], times * n[at])]
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(s[ends] - s[ends - sizes]) for s in sums)], ["row", "n_best", "count_sum"])
    return rows


def _passes(sizes: list[tuple[int, int]]) -> list[list[int]]:
    """Parts to broadcast together: at most BROADCAST pairs, or one part."""
    out, room = [], 0
    for part, size in sizes:
        if size > room:
            out.append([])
            room = BROADCAST
        if size:
            out[-1].append(part)
            room -= size
    return out


def align(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document: tokens of A and B, groups, links, and how usual its links are in all documents.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: ``n_best``
    links are the most frequent of their A id, ties included; ``count_sum`` adds up the
    documents that link the same ids.  ``definition`` is A's JSON, ``model`` B's file.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    linked = store(in_python(texts, _linked(spark.sparkContext.broadcast((definition, model))), _LINKS), "token-links")
    reader = Aligner(definition, model)
    kind, size_b = np.uint32 if reader.pairs < 1 << 32 else np.uint64, len(reader.bytes_b)
    share_package(spark)
    counts = store(in_python(linked.select("pairs"), _documents_of_pairs(kind, size_b), "part int, pairs binary, n binary")
                   .groupBy("part").applyInArrow(_pair_counts(kind, size_b),
                                                 "part int, size long, pairs binary, n binary, best binary"), "pair-counts")
    sums = spark.createDataFrame([], "row long, n_best long, count_sum long")
    for parts in _passes([tuple(r) for r in counts.select("part", "size").orderBy("part").collect()]):
        rows = counts.where(F.col("part").isin(parts)).toArrow()
        pairs, n, best = (unpacked(rows.column(c), k) for c, k in (("pairs", kind), ("n", np.int64), ("best", bool)))
        order = np.argsort(pairs)
        shared = spark.sparkContext.broadcast((pairs[order], n[order], best[order]))
        sums = sums.union(store(in_python(linked.select("row", "pairs", "times"), _weighed(shared, kind),
                                          "row long, n_best long, count_sum long"), "link-sums"))
        shared.unpersist()
    totals = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
