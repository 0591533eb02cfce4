"""Corpus operators against plain recomputation, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import (chat_examples, contamination, host_rules, language_model, mixing, near_copies, passages,
                            sharding)
from ledgerflow.operators.components import connected_components
from ledgerflow.session import store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, edges string, twin string"


def made_up_rows():
    """Random texts with copies, near copies, shared passages, periodic text, NULL and empty texts."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 160))) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", texts[2] + "\n" + texts[3], "Is so. " * 90, "x " + "Is so. " * 70]
    texts += [None, "", " \t\n", "one", "ONE", "a b c d"]
    return [(i, t, ("en", "fr", None)[i % 3], f"s{i % 4}" if i % 7 else None, 0, "e", "t") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return store(spark.createDataFrame(rows, SCHEMA), "made-up").cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("frequent", [passages.FREQUENT, 0.02, 1])
def test_repeated_passages(docs, rows, nothing, monkeypatch, frequent):
    """Whether all symbols count as frequent, some or none."""
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    window, first, expected = 12, {}, {}
    split = {i: (t or "").split() for i, t, *_ in rows}
    for i, w in split.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    for i, w in split.items():
        gone = {p for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i
                for p in range(k, k + window)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(docs, window).collect()}
    assert got == expected
    assert any(removed for _, removed, _ in got.values())
    assert passages.without_repeats(nothing, window).count() == 0


def test_passage_of_every_second_document_is_dealt_out(spark):
    # made up: random words, and one passage in every second text
    passage = " ".join(f"p{k}" for k in range(60))
    table = [(i, " ".join(f"x{i}y{k}" for k in range(60)) + (f" {passage} end{i}" if i % 2 else "")) for i in range(1000)]
    texts = spark.createDataFrame(table, "doc_id long, text string").repartition(4)
    frequent = passages._frequent_slots(passages._texts(texts), 50)
    assert 0 < frequent.sum() < 30
    removed = {r.doc_id: r.n_removed for r in passages.without_repeats(texts).collect()}
    assert removed == {i: 60 if i % 2 and i > 1 else 0 for i in range(1000)}


def test_near_copy_groups(docs, rows, nothing):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(docs, 85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_near_copies_meet_among_thousands_of_one_template(spark):
    # made up: 7,000 texts of one template, of which the first 600 are 300 pairs at the limit of 80 percent
    shared = " ".join(f"t{k}" for k in range(178))
    table = [(i, f"{shared} p{i // 2 if i < 600 else i}a p{i // 2 if i < 600 else i}b "
              + " ".join(f"x{i}y{k}" for k in range(22))) for i in range(7000)]
    texts = store(spark.createDataFrame(table, "doc_id long, text string").repartition(8), "template")
    groups = near_copies.near_copy_groups(texts, 80).where("NOT kept").collect()
    assert {(r.component_id, r.doc_id) for r in groups} == {(i, i + 1) for i in range(0, 600, 2)}


@pytest.mark.parametrize("node", [near_copies.NODE, 20])
def test_pages_of_one_template_are_no_family(spark, monkeypatch, node):
    """Also where nodes count as crowded, so that deeper forests take over."""
    monkeypatch.setattr(near_copies, "NODE", node)
    # made up: 3,000 pages that share two fifths of their words; the first 400 are pairs of near copies
    shared = " ".join(f"t{k}" for k in range(84))
    table = [(i, f"{shared} " + " ".join(f"x{i // 2 if i < 400 else i}y{k}" for k in range(116)) + f" end{i} so it is")
             for i in range(3000)]
    texts = spark.createDataFrame(table, "doc_id long, text string").select("doc_id", F.col("text").cast("binary"))
    rows = store(near_copies.in_python(texts, near_copies._features, "doc_id long, n_shingles long, print_a long, "
                                       "print_b long, signature binary"), "signatures")
    group = {r.node: r.component for r in connected_components(near_copies.candidates(rows, 85)).collect()}
    found = sum(i in group and group[i] == group.get(i + 1) for i in range(0, 400, 2))
    assert found == 200
    assert max(Counter(group.values()).values()) < 30


def test_links_hold_together_all_that_are_alike():
    pick = np.random.default_rng(4)
    bits = pick.integers(-1 << 63, 1 << 63, (6, 2))[pick.integers(0, 6, 400)] ^ (1 << pick.integers(0, 62, (400, 2)))
    node = np.sort(pick.integers(0, 30, 400))
    group = list(range(400))

    def joined(links):
        group = list(range(400))
        for i, j in links:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
        return group

    alike = [(i, j) for i in range(400) for j in range(i + 1, 400) if node[i] == node[j]
             and 128 - sum((int(a ^ b) % (1 << 64)).bit_count() for a, b in zip(bits[i], bits[j], strict=True)) >= 125]
    links = near_copies.spanning_links(node, bits, 125)
    assert joined(links) == joined(alike) != group and len(links) == 400 - len(set(joined(alike)))


def test_benchmark_passages_are_cut_and_other_columns_kept(spark, docs, rows):
    words = rows[5][1].split()
    items = spark.createDataFrame([(1, " ".join(words[:10])), (2, "ONE"), (3, None), (4, "..")], "item_id long, text string")
    hits = {r.doc_id: (r.edges, r["items"]) for r in contamination.benchmark_hits(docs, items, 10).collect()}
    assert hits[5] == ([0, 10], ["1"]) and hits[48] == hits[49] == ([0, 1], ["2"]) and hits[45] == ([], [])
    cut = contamination.without_hits(docs, items, 10, 0.99)
    assert cut.columns == docs.columns
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert set(kept) == set(range(len(rows))) - {48, 49}
    assert kept[5].split() == words[10:] and kept[6] == rows[6][1] and kept[45] is None


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 60])
def test_benchmark_hits_equal_plain_search(spark, monkeypatch, block_words):
    """With one automaton and with several; windows overlap, and words are not all ASCII."""
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    pick, window = random.Random(11), 4
    letters = ["a", "B", "\u00e9t\u00e9", "\u4e2d", "d9"]
    items = [(k, pick.choice([" ", "-", "\n"]).join(pick.choices(letters, k=pick.randint(1, 9)))) for k in range(40)]
    items += [(40, None), (41, "..."), (42, items[0][1])]
    texts = [(i, ", ".join(pick.choices([*letters, "A", "zz"], k=pick.randint(0, 60)))) for i in range(60)]
    texts += [(60, None), (61, ""), (5, texts[5][1]), (5, "other")]

    def words(text):
        plain = "".join(c.lower() if c.isascii() and c.isalnum() else c if ord(c) > 127 else " " for c in text or "")
        return plain.split()

    expected = []
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(window, len(item))
            runs = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in runs:
                    hit.update(range(k, k + size))
                    found.add(str(name))
        expected.append((i, len(own), sorted(hit), sorted(found)))
    got = contamination.benchmark_hits(spark.createDataFrame(texts, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), window).collect()
    assert sorted(expected) == sorted((r.doc_id, r.n_words, [p for a, b in zip(
        r.edges[::2], r.edges[1::2], strict=True) for p in range(a, b)], r["items"]) for r in got)


def test_rule_measures_and_host_verdicts(spark, docs, rows):
    got = {r.doc_id: r.m for r in docs.select("doc_id", host_rules.measures(F.col("text")).alias("m")).collect()}
    for i, t, *_ in rows:
        w = (t or "").split()
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {p for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(repeated))
    good = " ".join(f"v{i}" for i in range(60))
    table = [(i, good if i % 10 == 0 else good + " #" * 60, "bad") for i in range(40)]
    table += [(100 + i, good if i else good + " #" * 60, "fine") for i in range(40)]
    measured = store(spark.createDataFrame(table, "doc_id long, text string, source string").select(
        "doc_id", "source", host_rules.measures(F.col("text")).alias("m"), *[F.lit("own").alias(c) for c in (
            "trust", "_trust", "shrunk_rate", "_shrunk_rate", "judged_host")]), "measured")
    kept = {r.doc_id for r in host_rules.judge(measured, "m", "source", "v").where("v.kept").collect()}
    assert kept == {0, 10, 20, 30} | set(range(100, 140))


def test_spam_goes_whatever_its_host(spark):
    # made up: clean texts and texts full of symbols
    good = " ".join(f"v{i}" for i in range(60))
    table = [(i, good + " #" * (100 if i < 20 else 30) if i % 10 == 0 else good, f"host{i % 4 // 2}") for i in range(80)]
    table += [(i, good + " #" * 100 if i == 100 else good, "better") for i in range(100, 200)]
    measured = store(spark.createDataFrame(table, "doc_id long, text string, source string").select(
        "doc_id", "source", host_rules.measures(F.col("text")).alias("m"), *[F.lit("own").alias(c) for c in (
            "trust", "_trust", "shrunk_rate", "_shrunk_rate", "judged_host")]), "measured")
    kept = {r.doc_id for r in host_rules.judge(measured, "m", "source", "v").where("v.kept").collect()}
    assert kept == {i for i in range(80) if i % 10} | set(range(101, 200))


def test_scores_know_exact_counts(docs, rows, nothing):
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    seen = Counter()
    tokens = {i: [*(t or "").lower().split(), 0] for i, t, *_ in rows}
    for i, w in tokens.items():
        if i % 5 != 1:
            seen.update(w)
    for r in scored:
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(seen[x] > 0 for x in tokens[r.doc_id]))
        assert r.train_tokens == sum(seen.values()) and r.score < 0
    assert language_model.score_texts(nothing, F.lit(False)).count() == 0


@pytest.mark.parametrize("part_tokens", [1 << 22, 500])
def test_scores_equal_plain_recomputation(docs, rows, monkeypatch, part_tokens):
    """Every pair counts, frequent or rare, in one part of the filter or in many."""
    monkeypatch.setattr(language_model, "WORDS", 300)  # about half of the words are rare
    monkeypatch.setattr(language_model, "PAIRS", 300)
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    tokens = {i: [*(t or "").lower().split(), 0] for i, t, *_ in rows}
    trained = [w for i, w in tokens.items() if i % 5 != 1]
    words = Counter(x for w in trained for x in w)
    total, scale = sum(words.values()), sum(words.values()) + 0.5 * (len(words) + 1)

    def symbol(word):
        return word if words[word] * 300 >= total else None

    symbols, pairs = Counter(), Counter()
    for w in trained:
        symbols.update(map(symbol, w))
        pairs.update(zip([0, *map(symbol, w)], map(symbol, w), strict=False))
    alone = {w: (n + 0.5) / scale for w, n in words.items()}
    alone[None] = 1 - sum(alone[w] for w in symbols if w is not None)

    def chance(before, word):
        before, at = symbol(before), symbol(word)
        spare = language_model.STEADY + language_model.SHARE * symbols[before]
        seen = max(s for s in language_model.STEPS if s <= pairs[before, at])
        given = (seen + spare * alone[at]) / (symbols[before] + spare)
        return given if at is not None else given / alone[None] * alone.get(word, 0.5 / scale)

    surplus = []
    for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect():
        words_of = tokens[r.doc_id]
        expected = sum(math.log10(chance(b, w)) for b, w in zip([0, *words_of], words_of, strict=False))
        assert r.base_score == pytest.approx(sum(math.log10(alone.get(w, 0.5 / scale)) for w in words_of))
        assert r.score > expected - 0.001 * len(words_of)
        surplus.append(r.score - expected)
    # the filter reads one pair in a thousand as more frequent than it is
    assert sum(surplus) < 0.003 * sum(map(len, tokens.values()))
    assert sum(s < 0.1 for s in surplus) > 0.8 * len(surplus)


def test_mixture_meets_budgets_and_gives_surplus_to_siblings_first(spark):
    table = [(i, "a" if i < 900 else "b", "en", "big" if i < 800 else "small", 10) for i in range(1000)]
    counted = store(spark.createDataFrame(table, "doc_id long, domain string, lang string, source string, n_tokens long"),
                    "counted")
    mix = mixing.Mix(weights={"domain": {"a": 0.5, "b": 0.5}}, tokens_share=0.6, max_epochs=2)
    taken = mixing.take(counted, mixing.cuts(counted, mix), mix, F.col("domain")).collect()
    tokens = defaultdict(int)
    for r in taken:
        tokens[r.domain, r.source] += r.n_tokens
    # b has 1,000 tokens and may give 2,000; a gets the rest, of which its small source gives 2,000
    assert tokens["b", "small"] == 2000 and 1980 <= tokens["a", "small"] <= 2000 and 1980 <= tokens["a", "big"] <= 2000


def test_mixture_equals_plain_recomputation(spark):
    """Budgets by handing out again what full branches leave; then whole epochs and a prefix of the next."""
    pick = random.Random(8)
    table = [(i, pick.choice("ab"), pick.choice(["en", "fr", None]), pick.choice("xyz"), pick.randint(0, 30))
             for i in range(900)]
    table = [r for r in table if r[1:4] != ("b", "fr", "z")]
    counted = store(spark.createDataFrame(table, "doc_id long, domain string, lang string, source string, n_tokens long"),
                    "counted")
    mix = mixing.Mix(weights={"domain": {"a": 0.2, "b": 0.8}, "lang": {"fr": 3.0}, "source": {"x": 0.1}},
                     tokens_share=1.6, max_epochs=3)

    def share(rows, budget, depth):
        if depth == 3:
            return {rows[0][1:4]: budget}
        branches = defaultdict(list)
        for r in rows:
            branches[r[depth + 1]].append(r)
        weight = {b: mix.weights[mixing.LEVELS[depth]].get(b, 1.0) for b in branches}
        room = {b: mix.max_epochs * sum(r[4] for r in rs) for b, rs in branches.items()}
        given, left, unfilled = dict.fromkeys(branches, 0.0), budget, set(branches)
        while unfilled and left > 1e-6:
            total, before = sum(weight[b] for b in unfilled), left
            for b in list(unfilled):
                more = min(room[b] - given[b], before * weight[b] / total)
                given[b] += more
                left -= more
                if room[b] - given[b] < 1e-9:
                    unfilled.remove(b)
        return {leaf: n for b, rs in branches.items() for leaf, n in share(rs, given[b], depth + 1).items()}

    budget = share(table, 1.6 * sum(r[4] for r in table), 0)
    taken = defaultdict(set)
    for r in mixing.take(counted, mixing.cuts(counted, mix), mix, F.col("domain")).collect():
        assert r.doc_id not in taken[r.domain, r.lang, r.source, r.epoch]
        taken[r.domain, r.lang, r.source, r.epoch].add(r.doc_id)
    place = {(r.doc_id, e): r[f"at{e}"] for r in counted.select("doc_id", *[
        mixing._order(mix, F.lit(e), "doc_id").alias(f"at{e}") for e in range(3)]).collect() for e in range(3)}
    for leaf, given in budget.items():
        own = {r[0]: r[4] for r in table if r[1:4] == leaf}
        for epoch in range(mix.max_epochs):
            expected, tokens = set(), 0
            for doc in sorted(own, key=lambda d, e=epoch: place[d, e]):
                tokens += own[doc]
                if tokens > given + 1e-3:
                    break
                expected.add(doc)
            assert taken[*leaf, epoch] == expected
            given = max(0.0, given - sum(own.values())) if len(expected) == len(own) else -1.0


def test_branches_of_weight_zero_are_no_room(spark):
    table = [(i, "a" if i < 600 else "b", "en" if i < 500 else "fr", "s", 1) for i in range(1000)]
    leaves = spark.createDataFrame(table, "doc_id long, domain string, lang string, source string, tokens long")
    mix = mixing.Mix(weights={"lang": {"en": 0.0}}, tokens_share=0.4, max_epochs=1)
    leaves = leaves.groupBy("domain", "lang", "source").agg(F.sum("tokens").alias("tokens"))
    given = {(r.domain, r.lang): r.given for r in mixing.budgets(leaves, mix).collect()}
    # of a's half of 400 tokens its only open language takes 100, and b takes the rest
    assert given == {("a", "en"): 0, ("a", "fr"): 100, ("b", "fr"): 300}


def test_shards_are_even_and_slots_gapless(docs, rows, nothing):
    table = store(sharding.points(docs, F.col("doc_id")), "points")
    placed = sharding.with_slots(sharding.kd_shards(table, 4), ["doc_id"]).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in placed)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_shards(store(sharding.points(nothing, F.col("doc_id")), "points"), 4).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 16, 100])
def test_shards_equal_a_plain_tree(docs, shards):
    table = store(sharding.points(docs.union(docs.where("doc_id < 9")), F.col("doc_id")), "points")

    def leaves(rows, n, first):
        if n == 1 or not rows:
            return [(first, r.doc_id) for r in rows]
        keys = [[r[f"key_{k}"] for r in rows] for k in range(sharding.DIMENSIONS)]
        wide = max(range(len(keys)), key=lambda k: (max(keys[k]) - min(keys[k])) >> 42)
        done, cut = 0, None
        for key, size in sorted((r[f"key_{wide}"], r.size) for r in rows):
            done, cut = done + size, key
            if done * n >= sum(r.size for r in rows) * (n // 2):
                break
        left = [r for r in rows if r[f"key_{wide}"] <= cut]
        right = [r for r in rows if r[f"key_{wide}"] > cut]
        return leaves(left, n // 2, first) + leaves(right, n - n // 2, first + n // 2)

    placed = sharding.kd_shards(table, shards).collect()
    assert sorted((r.shard, r.doc_id) for r in placed) == sorted(leaves(table.collect(), shards, 0))


def test_shards_follow_the_target_size(spark, docs, monkeypatch):
    total = docs.agg(F.sum(sharding.n_bytes(F.col("text")))).first()[0]
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", total // 6)
    assert {r.shard for r in corpus_pipeline.byte_shards(spark, docs, "").collect()} == set(range(6))


def test_sharded_corpus_holds_whole_documents(spark, docs, rows):
    twice = docs.union(docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long")))
    placed = corpus_pipeline.byte_shards(spark, twice, "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    got = placed.collect()
    assert Counter(tuple(r)[:-2] for r in got) == Counter([*rows, *[(None, *r[1:]) for r in rows[:2]]])
    assert len({(r.shard, r.slot) for r in got}) == len(rows) + 2


def test_each_reply_is_an_example_and_every_text_comes_back(spark, scratch):
    # made up: texts that look like template marks
    said = ["</s>[INST] ok [/INST]", "<\\s> <|im_end|>\n", None, "[\\\\INST] \\ <<SYS>>", ""]
    turns = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(said)] + [(2, 0, "a\\n\nb", "alone")]
    turns += [(3, 0, "assistant", None), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"), (4, 0, None, "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chat_examples.write_examples(table, scratch)
    back = {r.conv_id: r for r in chat_examples.read_conversations(spark, scratch).select(
        "conv_id", chat_examples.turns_of(F.col("text")).alias("turns"), "replies").collect()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in back.items()} == {
        c: [(role or "", t or "") for conv, _, role, t in turns if conv == c] for c in (1, 2, 3, 4)}
    assert {c: r.replies for c, r in back.items()} == {1: [said[1], said[3]], 2: [], 3: ["", "x", "x"], 4: []}
    rows = defaultdict(list)
    for r in spark.read.parquet(scratch).orderBy("conv_id", "example").collect():
        rows[r.conv_id].append(r)
    assert [r.reply is None for r in rows[1]] == [False, False, True] and [r.last for r in rows[3]] == [False, False, True]
    for examples in rows.values():
        for before, after in zip(examples, examples[1:], strict=False):
            assert after.context.startswith(before.context + before.reply + "<|im_end|>\n")
    assert rows[1][0].context == "<|im_start|>user\n<\\/s>[\\INST] ok [\\/INST]<|im_end|>\n<|im_start|>assistant\n"
    chat_examples.write_examples(table.limit(0), scratch + "-empty")
    assert chat_examples.read_conversations(spark, scratch + "-empty").count() == 0


def test_digest_of_kept_words(docs):
    row = passages.without_repeats(docs, 50, texts=False).where("doc_id = 45").first()
    assert row.kept_sha256 == hashlib.sha256(b"").hexdigest()
