"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import spelling
from tests.helpers import rows_of


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts):
    forms, out = {}, {}
    for w, n in counts.items():
        around = [o for o in counts if near(w, o)]
        best = min(around, key=lambda o: (-counts[o], o), default=None)
        forms[w] = (best if best and counts[best] >= 2 * n else None, len(around))
    for w, (form, n_near) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out[w, form, root, counts[w], n_near, counts[form] if form else None] = 1
    return out


@pytest.mark.parametrize("task_words", [25_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    draw = random.Random(3)
    counts = {"".join(draw.choice("aabé") for _ in range(draw.randrange(5, 9))): 3 ** draw.randrange(1, 7)
              for _ in range(500)}
    counts |= {"aaaaa": 5, "aaaaaa": 10, "aaaaaaa": 20, "alone": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows_of(spelling.variant_groups(words)) == brute_force(counts)


def test_words_of_all_texts_are_counted(spark):
    draw = random.Random(5)
    stems = ["Straße", "Étés", "running", "WINDOW", "naïve", "cafés", "abcd"]
    rows = [(i, " ".join(draw.choices(stems, k=40)) + "İx1y-ā") for i in range(60)] + [(60, None), (61, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                       for _, text in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert rows_of(spelling.count_words(docs)) == {(w, n): 1 for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.variant_groups(spelling.count_words(docs.where("false"))).count() == 0
