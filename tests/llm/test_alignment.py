"""Token alignment against whole-text encoding and comparison of all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from tests.helpers import rows_of

FOLDER = Path(os.environ.get("TOKENIZER_DIR", "."))


def texts():
    """Invented texts with white space, control strings and characters outside the vocabularies."""
    draw = random.Random(7)
    parts = ["hello", "Wörter", "日本語", "𝔘𝔫𝔦", "</s>", "<s>", "<|endoftext|>", "[INST]", "it's", "3.14", "\n", "\t", " ", "  ",
             "\r\n", " ", "ﬁ", "é", "​", "\x00", "\x85", "don't", "...", "unbelievable", "　", "👩‍👩‍👧", "\x1c"]
    out = [None, "", " ", "  lead", "trail ", "a ▁ b", "plain words only"]
    out += ["".join(draw.choice(["", " ", " "]) + draw.choice(parts) for _ in range(draw.randrange(1, 40))) for _ in range(120)]
    return out + out[-3:]


def expected(rows, definition, model):
    both = alignment.Aligner(definition, model)
    a_tokens = Tokenizer.from_str(definition)
    a_tokens.encode_special_tokens = True
    aligned, documents = [], defaultdict(int)
    for doc_id, text in rows:
        data = (" " + (text or "")).encode()
        a = a_tokens.encode(data.decode(), add_special_tokens=False).ids
        b = both.b.encode(text or "")
        spelt = [b"".join(table[i] for i in ids) for table, ids in ((both.bytes_a, a), (both.bytes_b, b))]
        if not text or spelt != [data, data]:
            aligned.append((doc_id, [], [], [], []))
            continue
        ranges = []
        for table, ids in ((both.bytes_a, a), (both.bytes_b, b)):
            ends = [sum(len(table[i]) for i in ids[:k + 1]) for k in range(len(ids))]
            ranges.append([(i, e - len(table[i]), e) for i, e in zip(ids, ends, strict=True)])
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        common = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in r if lo <= s and e <= hi) for r in ranges)
                  for lo, hi in zip([0, *common], common, strict=False)]
        aligned.append((doc_id, a, b, groups, links))
        for pair in set(links):
            documents[pair] += 1
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return {(d, len(a), len(b), len(g), len(k), sum(documents[p] == best[p[0]] for p in k), sum(documents[p] for p in k),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else ""): 1 for d, a, b, g, k in aligned}


@pytest.mark.parametrize("together", [1 << 22, 1])
def test_alignment_equals_byte_ranges(spark, monkeypatch, together):
    monkeypatch.setattr(alignment, "BROADCAST", together)
    monkeypatch.setattr(alignment, "PARTS", 3)
    definition, model = (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, row long")
    got, wanted = rows_of(alignment.align(docs, definition, model)), expected(rows, definition, model)
    assert sum(r[1] > 0 for r in wanted) > 50
    assert got == wanted
    assert alignment.align(docs.where("false"), definition, model).count() == 0


def test_cuts_are_moved_to_the_end_of_the_tokens_bytes():
    # " é" as " \xc3" and "\xa9", which share the span of one letter, then as " " and the letter
    assert alignment.cuts(np.array([3, 3]), np.array([2, 1])).tolist() == [2, 3]
    assert alignment.cuts(np.array([1, 3]), np.array([1, 2])).tolist() == [1, 3]
    assert alignment.cuts(np.array([1, 1, 3]), np.array([1, 1, 1])).tolist() == [1, 2, 3]


def test_words_are_encoded_in_runs():
    aligner = alignment.Aligner((FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes())
    encode, seen = aligner.b.encode, []
    aligner.b.encode = lambda texts, **options: seen.extend(texts) or encode(texts, **options)
    words = [f"word{i}" for i in range(20 * alignment.RUN)]
    words[70] = "a\u2581b"  # the model reads this sign as a space
    aligner.learn(words)
    assert len(seen) < 20 + 2 * alignment.RUN
    assert aligner.known[words[70]] == () and all(aligner.known[w] for w in words if w != words[70])
    alone = alignment.Aligner(aligner.a.to_str(), aligner.b.serialized_model_proto())
    for word in words[60:80]:
        alone.learn([word])
        assert alone.known[word] == aligner.known[word]
