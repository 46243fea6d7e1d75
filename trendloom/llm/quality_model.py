"""Quality by language model: how surprising a text is to one trained on trusted texts.

The model is an interpolated Kneser-Ney model over words, three in a row. Its counts cover
all trusted text and stay in Spark tables, dealt by the hash of a run of words. The log
probability of a text is a sum over its runs: each run seen in training adds what it changes
about the next lower order, and unseen ones add nothing. Texts are therefore scored by one
join of their distinct runs with the model.

A text that the model has seen would look too good. The texts are dealt into two halves by
their hash, and each half is scored by what the trusted texts of the other one teach. A text
is kept when its perplexity lies between two quantiles of the trusted texts in its language.

The runs of a corpus take many times its disk. They are therefore worked out in parts, one
after the other, and the shuffle files of a part go before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, mix, text_slices, texts_as_bytes, window_hashes
from trendloom.llm.mixing import n_words
from trendloom.session import checkpointed, scratch_tables

#: Words in the longest runs.
ORDER = 3

#: Parts that the runs are dealt into. More take less disk and more time.
PARTS = 8

#: Value of each byte in the hash of a word; white space has none and parts words.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[list(b" \t\n\r\x0b\x0c")] = 0
_FACTOR = 0x9E3779B97F4A7C15
_BEFORE, _AFTER = mix(np.array([2**40, 2**41], np.uint64))


def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, factor % 2**64, np.uint64))


def marked_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in one array, with the text of each and its place there.

    ``ORDER - 1`` marks stand before a text and one after it; texts without words are left out.
    """
    values = _BYTES[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(values != 0))
    starts, ends = edges[::2], edges[1::2]
    # The hash of a word is a polynomial of its bytes, taken from running sums over all texts.
    sums = np.cumsum(values * _powers(_FACTOR, len(values)))
    hashes = mix((sums[ends] - sums[starts]) * _powers(pow(_FACTOR, -1, 2**64), len(values))[starts])
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owners = np.searchsorted(firsts, starts, side="right") - 1
    used, sizes = np.unique(owners, return_counts=True)
    sizes += ORDER
    before = np.cumsum(sizes) - sizes
    words = np.full(sizes.sum(), _BEFORE)
    words[np.arange(len(hashes)) + np.repeat(ORDER * np.arange(len(used)) + ORDER - 1, sizes - ORDER)] = hashes
    words[before + sizes - 1] = _AFTER
    return words, np.repeat(used, sizes), np.arange(len(words)) - np.repeat(before, sizes)


def runs(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of 1, 2, ... ``ORDER`` words that end at each word from the ``ORDER``-th on."""
    return [window_hashes(words, k)[ORDER - k:].view(np.int64) for k in range(1, ORDER + 1)]


def count_runs(texts: DataFrame) -> DataFrame:
    """How often (``n``) each longest run occurs in the texts.

    ``run1``, ``run2``, ... are the runs that end with its last word, and ``before2``, ...
    those runs without that word.
    """
    names = [*(f"run{k}" for k in range(1, ORDER + 1)), *(f"before{k}" for k in range(2, ORDER + 1))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, _, place = marked_words(texts_as_bytes(batch))
            if len(words):
                own = place[ORDER - 1:] >= ORDER - 1
                columns = [r[own] for r in runs(words)]
                columns += [window_hashes(words, k - 1)[ORDER - k:-1].view(np.int64)[own] for k in range(2, ORDER + 1)]
                _, first, n = np.unique(columns[ORDER - 1], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns), pa.array(n)], [*names, "n"])

    found = map_arrow(texts.select("text"), run, ", ".join(f"{c} long" for c in (*names, "n")))
    return found.groupBy(f"run{ORDER}").agg(*(F.first(c).alias(c) for c in names if c != f"run{ORDER}"), F.sum("n").alias("n"))


def _cut(counts: DataFrame) -> Column:
    """The part of ``n`` that goes to unseen runs; runs seen once, twice and more often differ."""
    seen = [max(1, n) for n in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()]
    y = seen[0] / (seen[0] + 2 * seen[1])
    cuts = [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])


def _part(df: DataFrame, column: str, part: int) -> DataFrame:
    return df.where(F.pmod(F.col(column), F.lit(PARTS)) == part)


def train(texts: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed) -> tuple[DataFrame, float]:
    """Model of the ``text`` column: what runs are worth (``run``, ``value``), and the log chance of an unseen word.

    A run has one row for what it says about its last word, and one for what it says about
    the next. Lower orders count in how many contexts a run was seen. ``store`` keeps the
    tables that the model is made of.
    """
    with scratch_tables(texts.sparkSession, "language_counts") as count:
        levels = [count(count_runs(texts))]
        for k in range(ORDER - 1, 0, -1):
            kept = [*(f"run{j}" for j in range(1, k)), *(f"before{j}" for j in range(2, k + 1))]
            levels.insert(0, count(levels[0].groupBy(f"run{k}").agg(*(F.first(c).alias(c) for c in kept), F.count("*").alias("n"))))

        cut = _cut(levels[0])
        size, total, rest = levels[0].agg(F.count("*"), F.sum("n"), F.sum(cut)).first()
        unseen = rest / total / (size + 1) if size else 1.0
        lower = store(levels[0].select("run1", ((F.col("n") - cut) / F.lit(total) + unseen).alias("lower")))
        values = [lower.select(F.col("run1").alias("run"), F.ln(F.col("lower") / unseen).alias("value"))]
        for k, level in enumerate(levels[1:], 2):
            cut, found = _cut(level), []
            for part in range(PARTS):
                # The word before the last is in a run's context and in its next shorter run, so a part has all of both.
                own = _part(level, "before2", part)
                below = lower if k == 2 else _part(lower, "before2", part).drop("before2")
                contexts = store(own.groupBy(f"before{k}").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("rest")))
                chance = (F.col("n") - cut) / F.col("total") + F.col("rest") * F.col("lower")
                found.append(store(
                    own.join(contexts.hint("shuffle_hash"), f"before{k}").join(below.hint("shuffle_hash"), f"run{k - 1}")
                    .withColumn("chance", chance).withColumn("value", F.ln(F.col("chance") / F.col("rest") / F.col("lower")))
                    .select(f"run{k}", "value", *(["before2", F.col("chance").alias("lower")] if k < ORDER else []))))
                values += [contexts.select(F.col(f"before{k}").alias("run"), F.ln("rest").alias("value")),
                           found[-1].select(F.col(f"run{k}").alias("run"), "value")]
            lower = reduce(DataFrame.union, found).drop("value")
    return reduce(DataFrame.union, values), math.log(unseen)


def perplexities(texts: DataFrame, model: DataFrame, unseen: float,
                 store: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``text_hash`` and ``perplexity`` of every text with words; without a model all are alike.

    ``texts`` has ``text_hash`` and ``text``. ``store`` keeps the sums of each part.
    """
    def runs_of(part: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                words, owners, place = marked_words(texts_as_bytes(batch))
                found = []
                for k in range(1, ORDER + 1):
                    hashes = window_hashes(words, k).view(np.int64)
                    own = (place[k - 1:] >= max(k - 1, ORDER - 2)) & (hashes % PARTS == part)
                    found.append((hashes[own], owners[k - 1:][own]))
                own, owner = map(np.concatenate, zip(*found, strict=True))
                _, first, n = np.unique(mix(own.view(np.uint64) ^ mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash").take(pa.array(owner[first])), pa.array(own[first]), pa.array(n)], ["text_hash", "run", "n"])
        return run

    sums = [store(map_arrow(texts.select("text_hash", "text"), runs_of(part), "text_hash long, run long, n long")
                  .join(_part(model, "run", part).hint("shuffle_hash"), "run")
                  .groupBy("text_hash").agg(F.sum(F.col("n") * F.col("value")).alias("value")))
            for part in range(PARTS)]
    # Rows that repeat a text add to one sum. The mark after a text counts as a word.
    sizes = (texts.select("text_hash", n_words("text").alias("size")).where("size > 0")
             .groupBy("text_hash").agg((F.sum("size") + F.count("*")).alias("size")))
    value = reduce(DataFrame.union, sums).groupBy("text_hash").agg(F.sum("value").alias("value"))
    return sizes.join(value, "text_hash", "left").select(
        "text_hash", F.exp(-unseen - F.coalesce("value", F.lit(0.0)) / F.col("size")).alias("perplexity"))


def judge_language(docs: DataFrame, trusted: DataFrame, low: float = 0.002, high: float = 0.99,
                   key: str = "doc_id") -> DataFrame:
    """Perplexity and verdict of every document: ``key``, ``lang``, ``perplexity``, ``kept``.

    ``trusted`` names the documents to learn from by ``key``. Kept are texts between the
    quantiles ``low`` and ``high`` of the trusted texts in their language; a language
    without trusted texts uses those of all languages. Texts without words and null texts
    are not kept. A missing language counts as one of its own. Rows with equal texts get
    the same perplexity.
    """
    text_hash = F.xxhash64("text")
    half = F.pmod(text_hash, F.lit(2))
    known = trusted.select(F.col(key).alias("id"), F.lit(True).alias("trusted")).distinct()
    scores = []
    for own in (0, 1):
        lessons = docs.where(half != own).select(F.col(key).alias("id"), "text").join(known.hint("merge"), "id", "left_semi")
        texts = docs.where(half == own).select(text_hash.alias("text_hash"), "text")
        with scratch_tables(docs.sparkSession, "language_model") as store:
            scores.append(checkpointed(perplexities(texts, *train(lessons, store), store)))
    scored = checkpointed(docs.select(F.col(key).alias("id"), "lang", text_hash.alias("text_hash"))
                          .join(scores[0].union(scores[1]), "text_hash", "left").join(known, "id", "left"))
    limits = F.percentile_approx("perplexity", F.array(F.lit(low), F.lit(high)), 100_000)
    learned = scored.where("trusted and perplexity is not null")
    by_lang = learned.groupBy(F.col("lang").alias("_lang")).agg(limits.alias("limits"))
    overall = learned.agg(limits).first()[0] or [0.0, float("inf")]
    limit = F.coalesce("limits", F.array(*(F.lit(float(x)) for x in overall)))
    return scored.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        F.col("id").alias(key), "lang", "perplexity",
        F.coalesce(F.col("perplexity").between(limit[0], limit[1]), F.lit(False)).alias("kept"))
