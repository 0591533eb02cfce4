"""Token-id files against the tokenizer itself, on rows made up for the test."""

from __future__ import annotations

import random
import string

import numpy as np
from tokenizers import Tokenizer

from ledgerflow.llm import token_files
from ledgerflow.llm.queries import tokenizer_definition

ODD = ["", " \t\n", "I'LL don'T we'Ve ''s 'sx", "x|y | z", "Σίσυφος ΟΔΟΣ étude İx", "a<|endoftext|>b <|EndOfText|>",
       "\x00\x1c\x7f\xa0 ", "word " * 30_000]


def test_word_ids_are_those_of_whole_texts():
    draw = random.Random(3)
    letters = string.printable + "''''<<||éÉİΣß́\x00\x1c漢"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    ids, counts = token_files.encoder(tokenizer_definition())([t.encode() for t in texts])
    parts = np.split(ids, np.cumsum(counts)[:-1])
    for text, part in zip(texts, parts, strict=True):
        assert part.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_files_give_back_every_document(spark, scratch):
    rows = [(i * 3, text) for i, text in enumerate(ODD)] + [(None, "no id"), (50, None), (51, "twice"), (51, "twice")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_file(table, scratch, tokenizer_definition(), 2)
    got = sorted(token_files.read_token_file(spark, scratch).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_str(tokenizer_definition()), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for r, (_, text) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_file(table.limit(0), f"{scratch}-empty", tokenizer_definition(), 2)
    assert token_files.read_token_file(spark, f"{scratch}-empty").count() == 0
