"""Small word tables (stop words, sentiment lexicons, tracked names) as column tests.

A word table is a dimension: it does not grow with the posts or tweets. It is
read once, its size is checked against a bound, and under the bound it is
shipped to the tasks inside the plan as a hash-set test (``isin`` compiles to
``InSet``). Over the bound, stop words and lexicons switch to joins;
``bounded_rows`` refuses other tables with a clear error rather than
collecting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.text import alnum_words
from trendloom.session import checkpointed

# Largest word table shipped inside a plan. A hundred thousand short words
# is a few megabytes, well within what a broadcast carries.
MAX_WORDS = 100_000


def bounded_rows(df: DataFrame, limit: int = MAX_WORDS) -> list:
    """Collect a dimension table after proving it has at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dimension table has more than {limit} rows; "
                         "join it instead of shipping it inside the plan")
    return rows


def word_list(df: DataFrame, col: str = "word", limit: int = MAX_WORDS) -> list[str]:
    rows = bounded_rows(df.select(col).where(F.col(col).isNotNull()).distinct(), limit)
    return sorted(r[0] for r in rows)


class Lexicon:
    """Positive and negative word sets of a sentiment lexicon.

    A lexicon up to ``MAX_WORDS`` words is shipped inside the plan and tested
    per word with a hash set. A larger one stays a table: each text's a-z0-9
    runs are exploded, joined to it and counted back per row.
    """

    def __init__(self, positive: list[str], negative: list[str], table: DataFrame | None = None):
        self.positive = sorted(set(positive))
        self.negative = sorted(set(negative))
        self.table = table

    @classmethod
    def from_table(cls, words: DataFrame, limit: int = MAX_WORDS) -> "Lexicon":
        pairs = words.select("word", "polarity").where(F.col("word").isNotNull()).distinct()
        rows = pairs.limit(limit + 1).collect()
        if len(rows) > limit:
            return cls([], [], table=pairs)
        return cls([w for w, p in rows if p == 1], [w for w, p in rows if p == -1])

    @property
    def small(self) -> bool:
        return self.table is None

    def _hits(self, words: Column, vocab: list[str]) -> Column:
        if not vocab:
            return F.lit(0)
        return F.size(F.filter(words, lambda w: w.isin(vocab)))

    def counts(self, text) -> tuple[Column, Column]:
        """(p, n) as columns: occurrences of positive and negative words in the text."""
        if not self.small:
            raise ValueError("a large lexicon scores with add_counts, add_score or add_polarity")
        words = alnum_words(text)
        p = F.coalesce(self._hits(words, self.positive), F.lit(0))
        n = F.coalesce(self._hits(words, self.negative), F.lit(0))
        return p.cast("int"), n.cast("int")

    def score(self, text) -> Column:
        """(p - n) / (p + n) over the text's a-z0-9 runs; 0 without hits or text."""
        p, n = self.counts(text)
        return score_from_counts(p, n)

    def polarity(self, text) -> Column:
        """1 when positive words outnumber negative ones, -1 when fewer, else 0."""
        p, n = self.counts(text)
        return F.signum(p - n).cast("int")

    def add_counts(self, df: DataFrame, text, p_col: str = "positive",
                   n_col: str = "negative") -> DataFrame:
        """Add the positive and negative hit counts of ``text`` to every row."""
        if self.small:
            p, n = self.counts(text)
            return df.withColumn(p_col, p).withColumn(n_col, n)
        text = F.col(text) if isinstance(text, str) else text
        # Stable row ids: the keyed rows are checkpointed before they are used twice.
        keyed = checkpointed(df.withColumn("_rid", F.monotonically_increasing_id()))
        words = keyed.select("_rid", F.explode(alnum_words(text)).alias("word"))
        hits = (words.join(self.table, "word")
                .groupBy("_rid").agg(F.count_if(F.col("polarity") == 1).alias("_p"),
                                     F.count_if(F.col("polarity") == -1).alias("_n")))
        return (keyed.join(hits, "_rid", "left")
                .withColumn(p_col, F.coalesce("_p", F.lit(0)).cast("int"))
                .withColumn(n_col, F.coalesce("_n", F.lit(0)).cast("int"))
                .drop("_rid", "_p", "_n"))

    def add_score(self, df: DataFrame, text, out: str = "score") -> DataFrame:
        """Add ``out``, the lexicon score of ``text``."""
        counted = self.add_counts(df, text, "_sp", "_sn")
        return counted.withColumn(out, score_from_counts(F.col("_sp"), F.col("_sn"))).drop(
            "_sp", "_sn")

    def add_polarity(self, df: DataFrame, text, out: str = "polarity") -> DataFrame:
        """Add ``out``, the -1/0/1 polarity of ``text``."""
        if self.small:
            return df.withColumn(out, self.polarity(text))
        counted = self.add_counts(df, text, "_sp", "_sn")
        return counted.withColumn(out, F.signum(F.col("_sp") - F.col("_sn")).cast("int")).drop(
            "_sp", "_sn")


def score_from_counts(p: Column, n: Column) -> Column:
    return F.when(p + n > 0, (p - n) / (p + n)).otherwise(F.lit(0.0)).cast("double")
