r"""Token-id files: bit-plane shuffled, compressed blocks with a chunk index.

The ids of whole documents, in ascending document order, are laid end to end
and cut into blocks of BLOCK ids.  A block is transposed into its four byte
planes, so that the high bytes, which hardly change, stand together, and each
plane is compressed with zstandard.

A token file is a Parquet folder: one row per segment, a run of whole documents
with at least SEGMENT ids, holds the documents' ids and lengths and the planes
of each block.  Any storage that Spark writes to will do, a lost task is simply
run again, and a reader decodes segments independently.  ``chunk index`` is a
small table beside it: for each segment its place in the order, its first id's
position among all ids, and its size.

NULL text has no ids but its end id.  Documents without id come first; rows
that repeat an id follow each other, ordered by text.
"""

from __future__ import annotations

import json
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.words import chunks
from ledgerflow.session import in_python

BLOCK, SEGMENT = 1 << 16, 1 << 20
#: Distinct words whose ids a Python worker remembers between chunks of text; beyond that it starts afresh.
REMEMBERED = 700_000

SCHEMA = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<int>, "
          "blocks array<array<binary>>")


def _pieces_pattern(definition: dict) -> regex.Pattern | None:
    """The pattern that finds the pieces of lower-case text which the tokenizer's model sees as bytes.

    None if the tokenizer does more to a text than that.
    """
    normal, split = (definition.get(k) or {} for k in ("normalizer", "pre_tokenizer"))
    normal, split = normal.get("normalizers", []), split.get("pretokenizers", [])
    if [s["type"] for s in (*normal, *split)] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
        return None
    if normal[1]["pattern"] != {"Regex": r"\s+"} or split[1]["add_prefix_space"] or split[1]["use_regex"]:
        return None
    if split[0]["behavior"] != "Removed" or not split[0]["invert"] or "Regex" not in split[0]["pattern"]:
        return None
    return regex.compile(split[0]["pattern"]["Regex"])


#: Byte-level models spell a byte as the character of that number if it is visible, else as one from 256 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
_SPELLED = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


class _PieceIds(dict):
    """Ids of the pieces that the tokenizer's model sees, as bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        ids = [token.id for token in self.tokenize(piece.encode().decode("latin-1").translate(_SPELLED))]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class _WordIds(dict):
    """Ids of each word as bytes, for tokenizers that never join words across white space."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.pattern = _pieces_pattern(parts)
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        self.pieces = _PieceIds(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.pattern is None or any(token in text for token in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        else:
            if not text.isascii():  # a capital sigma is lowered alike wherever it stands
                text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
            packed = b"".join(map(self.pieces.__getitem__, self.pattern.findall(text.lower())))
        self[word] = packed
        return packed

    def forget(self) -> None:
        """Start afresh once too many words or pieces are held."""
        for held in (self, self.pieces):
            if len(held) > REMEMBERED:
                held.clear()


_KNOWN: dict[int, _WordIds] = {}


def encoder(definition: str):
    """A function from texts to all their ids in order and the number of ids of each text.

    The tokenizer must drop white space and split at it, so that a text's ids
    are those of its words; each distinct word is encoded once per worker.
    """
    key = zlib.crc32(definition.encode())
    if key not in _KNOWN:
        _KNOWN[key] = _WordIds(definition)
    known = _KNOWN[key]

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        known.forget()
        packed = [b"".join(map(known.__getitem__, text.split())) for text in texts]
        counts = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        return np.frombuffer(b"".join(packed), dtype="<u4"), counts
    return encode


def planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of a block of ids, compressed."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def ids_of(block: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack(p), np.uint8) for p in block], axis=1)).view("<u4")[:, 0]


def _segments(definition: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        part, segment = TaskContext.get().partitionId(), 0
        docs, pieces, lengths, size = [], [], [], 0

        def closed():
            ids = np.concatenate(pieces)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())),
                 pa.array([np.concatenate(lengths)], pa.list_(pa.int32())),
                 pa.array([[planes(ids[a:a + BLOCK]) for a in range(0, len(ids), BLOCK)]],
                          pa.list_(pa.list_(pa.binary())))],
                ["part", "segment", "n_ids", "doc_ids", "lengths", "blocks"])

        for own, texts in chunks(batches):
            ids, counts = encode(texts)
            docs += own
            pieces.append(np.insert(ids, np.cumsum(counts), end_id))
            lengths.append(counts + 1)
            size += len(pieces[-1])
            if size >= SEGMENT:
                yield closed()
                segment, docs, pieces, lengths, size = segment + 1, [], [], [], 0
        if docs:
            yield closed()
    return rows


def write_token_file(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) in ascending doc_id order into ``folder``.

    ``tokenizer`` is the tokenizer's JSON definition.  ``folder`` must be new.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ordered = documents.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_python(ordered, _segments(tokenizer, end_id), SCHEMA).write.parquet(f"{folder}/segments")
    sizes = documents.sparkSession.read.schema(SCHEMA).parquet(f"{folder}/segments").select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.join(parts, "part")
     .select("part", "segment", (F.col("first") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"),
             "n_ids").write.parquet(f"{folder}/index"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, docs, lengths, blocks in zip(*(batch.column(k) for k in range(4)), strict=True):
            ids = np.concatenate([ids_of(block) for block in blocks.as_py()]).tobytes()
            ends = np.cumsum(lengths.values.to_numpy().astype(np.int64))
            firsts = np.concatenate(([0], ends[:-1]))
            for at in range(0, len(ends), 5000):
                own = slice(at, at + 5000)
                yield pa.RecordBatch.from_arrays(
                    [docs.values[own], pa.array(firsts[own] + start.as_py()), pa.array((ends - firsts)[own]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(firsts[own].tolist(), ends[own].tolist(), strict=True)],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document; ids are little-endian unsigned 32-bit integers."""
    segments = spark.read.schema(SCHEMA).parquet(f"{folder}/segments")
    index = spark.read.schema("part int, segment int, start long, n_ids long").parquet(f"{folder}/index")
    rows = segments.drop("n_ids").join(index, ["part", "segment"]).select("start", "doc_ids", "lengths", "blocks")
    return in_python(rows, _documents, "doc_id long, start long, n_tokens long, ids binary")
