"""Stop-word sets and word counting with the package's tokenizers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions import text as T
from trendloom.functions.lexicon import MAX_WORDS


def stopword_set(stopword_lines: DataFrame, extra: Sequence[str] = (),
                 col: str = "line") -> DataFrame:
    """Distinct lower-cased white-space-separated words of the lines, plus extra terms."""
    words = (stopword_lines
             .select(F.explode(T.whitespace_words(F.lower(F.col(col)))).alias("word")))
    if extra:
        spark = stopword_lines.sparkSession
        extras = spark.createDataFrame([(w.lower(),) for w in extra], "word string")
        words = words.unionByName(extras)
    return words.where(F.length("word") > 0).distinct()


class StopWords:
    """A stop-word set: a hash-set test when it is small, an anti join when it is not.

    Up to ``limit`` words the set is collected and tested with ``isin``
    (a hash lookup in generated code). A larger set stays a DataFrame and is
    removed with a left anti join, which Spark broadcasts or shuffles by its
    measured size.
    """

    def __init__(self, words: list[str] | None = None, table: DataFrame | None = None):
        self.words, self.table = words, table

    @classmethod
    def from_words(cls, words: DataFrame, limit: int = MAX_WORDS) -> "StopWords":
        distinct = words.select("word").where(F.col("word").isNotNull()).distinct()
        rows = distinct.limit(limit + 1).collect()
        if len(rows) <= limit:
            return cls(words=sorted(r[0] for r in rows))
        return cls(table=distinct)

    @property
    def small(self) -> bool:
        return self.words is not None

    def __bool__(self) -> bool:
        return self.table is not None or bool(self.words)

    def __iter__(self):
        if not self.small:
            raise TypeError("a large stop-word set is a DataFrame; use drop()")
        return iter(self.words)

    def drop(self, df: DataFrame, col: str = "word") -> DataFrame:
        """Rows of ``df`` whose ``col`` is not a stop word."""
        if self.small:
            return df.where(~F.col(col).isin(self.words)) if self.words else df
        return df.join(self.table.withColumnRenamed("word", col), col, "left_anti")


def stopwords(stopword_lines: DataFrame, extra: Sequence[str] = (),
              limit: int = MAX_WORDS) -> StopWords:
    """The stop-word set of the lines plus extra terms."""
    return StopWords.from_words(stopword_set(stopword_lines, extra), limit)


def drop_stopwords(out: DataFrame, stop, col: str = "word") -> DataFrame:
    """Rows of ``out`` whose ``col`` is not in ``stop`` (a list or a StopWords set)."""
    if isinstance(stop, StopWords):
        return stop.drop(out, col)
    return out.where(~F.col(col).isin(list(stop))) if stop else out


def _drop(out: DataFrame, stop) -> DataFrame:
    return drop_stopwords(out, stop, "word")


def keyword_tokens(df: DataFrame, text_col: str, stop: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per keyword occurrence: Treebank tokens, lower-cased, ASCII
    letters and digits only, stop words removed. ``keep`` columns ride along."""
    exploded = df.select(*keep, F.explode(T.tokens(F.col(text_col))).alias("tok"))
    word = F.lower(F.col("tok"))
    out = exploded.where(T.is_ascii_alnum("tok")).select(*keep, word.alias("word"))
    return _drop(out, stop)


def alnum_tokens(df: DataFrame, text_col: str, stop: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """One row per a-z0-9 run of the lower-cased text that is not a stop word."""
    out = df.select(*keep, F.explode(T.alnum_words(F.col(text_col))).alias("word"))
    return _drop(out, stop)


def loose_tokens(df: DataFrame, text_col: str, stop: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """One row per loose-tokenizer word that is not a stop word."""
    out = df.select(*keep, F.explode(T.loose_words(F.col(text_col))).alias("word"))
    return _drop(out, stop)


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per (by..., word); partial aggregation runs before the shuffle."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
