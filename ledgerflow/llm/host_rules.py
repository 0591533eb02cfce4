r"""Quality rules judged per document and per host.

Each document is measured by simple text rules.  Failures are then summed by
host; a host's failure rate is drawn towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so that a host with three documents is
not condemned by one of them.  A document goes if it breaks a hard rule or a
soft one.  How strict the soft rules are depends on the host: the better its
shrunk rate is than that of all documents, the further their limits move from
the usual ones towards those of clear spam, which goes whatever its host.
Clean documents of a bad host stay.

Words are runs of characters other than ``\x20`` and ``\x09-\x0D``.  NULL text
has no words and breaks a hard rule; NULL and empty hosts count as one host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import free_name, let
from ledgerflow.session import store

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; percentages are of the document's own words, characters or lines."""

    least_words: int = 50
    most_repeated_pct: int = 50      # words inside repeated runs of three
    most_symbols_pct: int = 10       # soft: symbols among the characters of words
    most_copied_lines_pct: int = 30  # soft: lines equal to an earlier one
    clear_symbols_pct: int = 30      # the same two limits for a host without failures
    clear_copied_lines_pct: int = 60
    worst_host_rate: float = 0.5     # from this shrunk rate on, the usual limits hold in any corpus


def _repeated_words(words: Column) -> Column:
    """Words inside a run of three that the text holds more than once."""
    runs = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"),
                           i.alias("at"))))

    def starts(sorted_runs):
        def same(i, j):
            return F.coalesce(F.get(sorted_runs, i)["run"] == F.get(sorted_runs, j)["run"], F.lit(False))

        kept = F.filter(F.sequence(F.lit(0), F.size(sorted_runs) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(kept, lambda i: F.get(sorted_runs, i)["at"]))

    def covered(at):
        gaps = F.zip_with(F.slice(at, 2, F.size(at)), at, lambda b, a: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(let(runs, starts), covered))


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_lines and n_repeat_words of a text, as a struct."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                           _repeated_words(w).cast("long").alias("n_repeat_words")))
    copies = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                           (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    word_chars = F.char_length(F.translate(text, SPACES, "")).cast("long")
    n_symbols = (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")
    return let(F.struct(counts.alias("c"), copies.alias("l")), lambda x: F.struct(
        x["c"]["n_words"].alias("n_words"), word_chars.alias("word_chars"), n_symbols.alias("n_symbols"),
        x["l"]["n_dup_lines"].alias("n_dup_lines"), x["l"]["n_lines"].alias("n_lines"),
        x["c"]["n_repeat_words"].alias("n_repeat_words")))


def hard_failure(m: Column, rules: Rules) -> Column:
    return ((m["n_words"] < rules.least_words)
            | (100 * m["n_repeat_words"] > rules.most_repeated_pct * m["n_words"]))


def soft_failure(m: Column, rules: Rules, trust: Column | None = None) -> Column:
    """Whether a soft limit is broken; ``trust`` in the host, 0 to 1, moves the limits towards clear spam."""
    trust = F.lit(0) if trust is None else trust
    symbols = rules.most_symbols_pct + (rules.clear_symbols_pct - rules.most_symbols_pct) * trust
    copied = rules.most_copied_lines_pct + (rules.clear_copied_lines_pct - rules.most_copied_lines_pct) * trust
    return (100 * m["n_symbols"] > symbols * m["word_chars"]) | (100 * m["n_dup_lines"] > copied * m["n_lines"])


def host_rates(documents: DataFrame, host: str, failed: Column) -> DataFrame:
    """``host, shrunk_rate, mean``: each host's failure rate under a beta prior fitted to all hosts.

    The prior's mean is the overall rate; its weight follows from how much more
    the hosts' rates vary than chance explains (method of moments).
    """
    hosts = documents.groupBy(F.coalesce(host, F.lit("")).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed.cast("long")).alias("bad"))
    hosts = store(hosts, "hosts")
    rate = F.col("bad") / F.col("n")
    whole = hosts.agg(F.sum("n").alias("n_all"), (F.sum("bad") / F.sum("n")).alias("mean"),
                      F.count(F.lit(1)).alias("hosts"), F.sum(F.lit(1.0) / F.col("n")).alias("inverse"))
    spread = (hosts.crossJoin(F.broadcast(whole))
              .agg(F.avg(F.pow(rate - F.col("mean"), 2)).alias("variance"), F.first("mean").alias("mean"),
                   F.first(F.col("inverse") / F.col("hosts")).alias("chance")))
    even = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("variance") - even * F.col("chance"), even * 1e-4)
    prior = spread.select("mean", F.when(even > 0, F.greatest(even / beyond - 1, F.lit(1.0)))
                          .otherwise(F.lit(1.0)).alias("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight")))
        .alias("shrunk_rate"), "mean")


def judge(measured: DataFrame, m: str, host: str, into: str, rules: Rules = Rules()) -> DataFrame:
    """Add ``into``: a struct of base_failed, shrunk_rate and kept.

    ``measured`` is a stored table whose column ``m`` holds ``measures`` of the
    text; it is read twice.  An empty table gives an empty one.
    """
    hard, soft = hard_failure(F.col(m), rules), soft_failure(F.col(m), rules)
    rates = store(host_rates(measured, host, hard | soft), "host-rates")
    usual = F.least("mean", F.lit(rules.worst_host_rate))
    trust = F.when(usual > 0, F.greatest(F.lit(0.0), 1 - F.col("shrunk_rate") / usual)).otherwise(F.lit(0.0))
    known, rate, trusted = (free_name(measured, c) for c in ("judged_host", "shrunk_rate", "trust"))
    rates = rates.select(F.col("host").alias(known), F.col("shrunk_rate").alias(rate), trust.alias(trusted))
    own = F.coalesce(measured[host], F.lit(""))
    verdict = F.struct(hard.alias("base_failed"), F.col(rate).alias("shrunk_rate"),
                       (~hard & ~soft_failure(F.col(m), rules, F.col(trusted))).alias("kept"))
    return (measured.join(rates, own == rates[known], "left")
            .withColumn(into, verdict).drop(known, rate, trusted))
