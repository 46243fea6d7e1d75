"""Quality rules by weak supervision: rules vote or abstain, and their votes are weighed.

Each rule calls a text good, bad, or abstains. Expectation-maximisation over the table of
vote patterns estimates how often each rule gives each vote on good and on bad texts,
without any labels; a text is then kept by its posterior probability of being good
rather than by passing every rule. Everything is a column expression, so nothing leaves
the JVM, and the pattern table has at most 3 to the power of the number of rules rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.session import checkpointed

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, 0, -1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in a ``size``-word window that the array holds twice or more."""
    def windows(w: Column) -> Column:
        return F.when(F.size(w) > size, F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)),
                                                    lambda i: F.xxhash64(F.slice(w, i, size))))

    def starts(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"),
                ((x["h"] == F.get(s, k - 1)["h"]) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))).alias("twice"))),
                lambda x: x["twice"]),
            lambda x: x["i"])))

    def covered(p: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(p, none, lambda a, i: F.struct(
            (a["n"] + i + size - F.greatest(a["end"], i)).alias("n"), (i + size).alias("end")), lambda a: a["n"])

    return F.coalesce(let(windows(words), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(starts(h)))), F.lit(0)).cast("long")


def text_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts that the rules judge, one row per row of ``docs``; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")

    def removed(chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
        repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col(key), counts.alias("c"),
        (F.length(text) - removed(SPACES)).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        removed("!").alias("n_shouts"), removed(".").alias("n_stops"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).alias("n_letters"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(key, "c.*", "word_chars", "n_symbols", "n_shouts", "n_stops", "n_capitals", "n_letters", "n_dup_lines")


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of ``text_statistics``.

    Junk comes in kinds that each break a few rules, so most rules say bad or abstain;
    only letters and sentences speak for a text.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    length = F.col("word_chars") / words
    many = F.col("n_words") >= 30
    bad = {
        "symbols": F.col("n_symbols") / words > 0.1,
        "repeats": F.col("n_repeat_words") / words > 0.2,
        "capitals": F.col("n_capitals") / chars > 0.25,
        "shouts": F.col("n_shouts") / words > 0.1,
        "variety": many & (F.col("n_distinct") / words < 0.2),
        "word_length": (length < 2.5) | (length > 12),
        "duplicate_lines": F.col("n_dup_lines") > 3,
    }
    votes = {name: F.when(test, BAD).otherwise(ABSTAIN) for name, test in bad.items()}
    letters = F.col("n_letters") / chars
    votes["letters"] = F.when(letters >= 0.9, GOOD).when(letters < 0.8, BAD).otherwise(ABSTAIN)
    stops = F.col("n_stops") / words
    votes["sentences"] = F.when(stops.between(0.02, 0.3), GOOD).when(many & (stops < 0.01), BAD).otherwise(ABSTAIN)
    return votes


def posterior(log_odds: float, evidence: dict[str, dict[int, float]]) -> Column:
    """Probability of a good text, from the log odds of each vote."""
    total = F.lit(log_odds)
    for name, by_vote in evidence.items():
        vote = F.col(f"vote_{name}")
        total += F.when(vote == GOOD, by_vote[GOOD]).when(vote == BAD, by_vote[BAD]).otherwise(by_vote[ABSTAIN])
    return 1 / (1 + F.exp(-total))


#: Assumed share of good and of bad texts that get each vote from a rule, before any text is seen.
PRIOR = {GOOD: (0.2, 0.1), BAD: (0.002, 0.25), ABSTAIN: (0.798, 0.65)}


def weigh_rules(votes: DataFrame, names: list[str], rounds: int = 30,
                good_share: float = 0.85, trust: float = 0.02) -> tuple[float, dict[str, dict[int, float]]]:
    """Estimate the share of good texts and what each rule's votes are worth.

    Starts from ``PRIOR``, which counts throughout as much as ``trust`` times the rows of
    either class: enough to steady votes that hardly occur, while the texts decide what the
    others are worth, in small tables and large ones alike. Every round weighs the vote
    patterns by the posterior of the last. Returns the log odds of a good text and those of
    every vote. Without rows the prior stands.
    """
    patterns = checkpointed(votes.groupBy(*(f"vote_{n}" for n in names)).count().coalesce(1))
    odds = math.log(good_share / (1 - good_share))
    evidence = {n: {v: math.log(good / bad) for v, (good, bad) in PRIOR.items()} for n in names}
    weight = F.col("count") * F.col("good")
    for _ in range(rounds):
        sums = patterns.withColumn("good", posterior(odds, evidence)).agg(
            F.sum("count").alias("all"), F.sum(weight).alias("good"),
            *(F.sum(F.when(F.col(f"vote_{n}") == v, x)).alias(f"{k}{n}{v}")
              for n in names for v in PRIOR for k, x in (("all", F.col("count")), ("good", weight)))).first()
        if not sums["all"]:
            break
        good, bad = sums["good"] + 1, sums["all"] - sums["good"] + 1
        before, odds = odds, math.log(good / bad)
        for n in names:
            for v, (if_good, if_bad) in PRIOR.items():
                on_good = sums[f"good{n}{v}"] or 0.0
                on_bad = (sums[f"all{n}{v}"] or 0) - on_good
                evidence[n][v] = math.log((on_good / good + trust * if_good) / (on_bad / bad + trust * if_bad))
        if abs(before - odds) < 1e-4:
            break
    return odds, evidence


def judge_quality(docs: DataFrame, key: str = "doc_id", keep_from: float = 0.5) -> DataFrame:
    """Statistics, votes and verdict of every row of ``docs``.

    Returns ``key``, the columns of ``text_statistics``, a ``vote_`` column for each rule,
    ``good`` (the posterior probability) and ``kept`` (``good`` is at least ``keep_from``).
    Null texts are judged as empty ones; repeated rows are judged alike, each on its own.
    """
    rules = rule_votes()
    votes = checkpointed(text_statistics(docs, key).select("*", *(v.alias(f"vote_{n}") for n, v in rules.items())))
    odds, evidence = weigh_rules(votes, list(rules))
    return votes.withColumn("good", posterior(odds, evidence)).withColumn("kept", F.col("good") >= keep_from)
