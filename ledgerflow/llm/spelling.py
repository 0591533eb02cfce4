r"""Group spelling variants: words that differ by one code point, led by the most frequent.

One edit leaves at least one half of a word intact, shifted by at most one place.  So
each word gives two disjoint chunks, its halves, and meets the grams that other words
have at those places: words of its own length at the same place, words shorter by one
at the same place or one before.  Words that share a chunk go to one task, where the
rest is verified.  A task verifies through tables of words with one place blanked or
removed, not by comparing all words that share a chunk, so frequent beginnings and
endings stay cheap.  Every near pair is found exactly once: by the half without the
edit, an edit within a run of equal letters counting as one of its first letter.

Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower case.
NULL texts hold no words; repeated documents count each time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import CHUNK, chunks
from ledgerflow.session import in_python, share_package, store

#: Words that one task verifies together, on average.
TASK_WORDS = 25_000

# The same letters as UTF-8: U+00C0 to U+00FF are C3 80 to C3 BF.
_RUN = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in chunks(batches, 8 * CHUNK):
        total = Counter()
        for text in texts:
            total.update(_RUN.findall(text.lower()))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()).cast(pa.string()),
                                          pa.array(list(total.values()), pa.int64())], ["word", "n"])


def count_words(documents: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word, n`` of the words with enough code points and occurrences in all texts."""
    texts = documents.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
    return in_python(texts, _word_counts, "word string, n long").where(F.char_length("word") >= shortest).groupBy(
        "word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _chunks(tasks: int) -> F.Column:
    """Where a word is sent: by its two halves, and by its grams where a longer word has a half."""
    size = F.char_length("word")

    def sent(longer, half, start, own):
        length = F.floor((size + longer) / 2).cast("int")
        gram = F.substring("word", (start(length) + 1).cast("int"), length)
        task = F.pmod(F.xxhash64(size + longer, F.lit(half), gram), F.lit(tasks)).cast("int")
        return F.struct(task.alias("task"), F.lit(half).alias("half"), F.lit(own).alias("own"))

    return F.array(sent(0, 0, lambda q: F.lit(0), True), sent(0, 1, lambda q: q, True),
                   sent(1, 0, lambda q: F.lit(0), False), sent(1, 1, lambda q: q - 1, False))


_NEAR = "word string, n long, n_near long, form string, form_n long"


def _verified(table: pa.Table) -> pa.Table:
    """Near words among those sent to one task: their number, and the most frequent of them."""
    counts = {}
    blanked, removed = defaultdict(list), defaultdict(list)
    shorter = []
    for word, n, half, own in zip(*(table.column(c).to_pylist() for c in ("word", "n", "half", "own")), strict=True):
        counts[word] = n
        if not own:
            shorter.append((half, word))
            continue
        middle = len(word) // 2
        for at in range(middle) if half else range(middle, len(word)):
            blanked[word[:at], word[at + 1:]].append(word)
            if at == 0 or word[at] != word[at - 1]:
                removed[half, word[:at] + word[at + 1:]].append(word)
    n_near, best = Counter(), {}

    def meet(word, others):
        n_near[word] += len(others)
        leader = min((-counts[o], o) for o in others)
        best[word] = min(best.get(word, leader), leader)

    for group in blanked.values():
        if len(group) > 1:
            first, second = sorted(group, key=lambda w: (-counts[w], w))[:2]
            for word in group:
                n_near[word] += len(group) - 1
                leader = second if word == first else first
                best[word] = min(best.get(word, (0, "")), (-counts[leader], leader))
    for key in shorter:
        if key in removed:
            meet(key[1], removed[key])
            for word in removed[key]:
                meet(word, [key[1]])
    words = list(counts)
    leaders = [best.get(w, (None, None)) for w in words]
    return pa.table({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64()),
                     "n_near": pa.array([n_near[w] for w in words], pa.int64()),
                     "form": pa.array([w for _, w in leaders], pa.string()),
                     "form_n": pa.array([n and -n for n, _ in leaders], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word, n``: how many words are near, and the most frequent of these.

    ``word, n, n_near, form, form_n``; ties go to the word that is first in code-point order.
    """
    tasks = words.count() // TASK_WORDS + 1
    sent = words.select("word", "n", F.explode(_chunks(tasks)).alias("at")).select("word", "n", "at.*")
    share_package(words.sparkSession)
    found = sent.groupBy("task").applyInArrow(_verified, _NEAR)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def variant_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word with its form, a near word at least ``times`` as frequent, and the root of its forms.

    ``word, form, root, n, n_near, form_n``.  Counts grow along the forms, so a chain has
    few steps and no loops; each round doubles the steps that are followed.
    """
    words = store(words, "words")
    clear = F.col("form_n") >= times * F.col("n")
    near = store(near_words(words).withColumns({"form": F.when(clear, F.col("form")), "form_n": F.when(clear, F.col("form_n"))}),
                 "near-words")
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        moved, roots = roots.where("moved"), roots.select("word", "root")
        if moved.isEmpty():
            break
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
