"""Community filters, candidate mention tagging and zero-filled grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.lexicon import bounded_rows
from trendloom.functions.time import epoch_seconds


def in_community(name: str = "politics", match: str = "exact", ignore_case: bool = False,
                 col: str = "subreddit") -> Column:
    """Subreddit test: exact equality (case-sensitive by default) or substring."""
    sub = F.col(col)
    target = name
    if ignore_case:
        sub, target = F.lower(sub), name.lower()
    if match == "exact":
        return sub == F.lit(target)
    if match == "contains":
        return sub.contains(target)
    raise ValueError(f"unknown match {match!r}")


def in_period(ts_col: str, start, end, strict_bounds: bool = False) -> Column:
    """start <= ts < end; with strict_bounds the start second is left out too."""
    ts = F.col(ts_col)
    lower = ts > F.lit(start) if strict_bounds else ts >= F.lit(start)
    return lower & (ts < F.lit(end))


def candidate_names(candidates: DataFrame, col: str = "full_name") -> list[str]:
    """Names of the tracked candidates, after a check that the table is small."""
    rows = bounded_rows(candidates.select(col).where(F.col(col).isNotNull()).distinct())
    return sorted(r[0] for r in rows)


def mentioned(text: Column, names: Sequence[str], ignore_case: bool = False) -> Column:
    """Array holding, per name, the name when the text contains it, else null.

    Built from one ``contains`` per name, so the test stays in generated code;
    exploding it and dropping the nulls is the theta join of posts and
    candidates.
    """
    if ignore_case:
        text = F.lower(text)
    hits = [F.when(text.contains(n.lower() if ignore_case else n), F.lit(n)) for n in names]
    if not hits:
        return F.array().cast("array<string>")
    return F.array(*hits)


def tag_mentions(df: DataFrame, names: Sequence[str], text_col: str = "body",
                 out_col: str = "candidate", ignore_case: bool = False) -> DataFrame:
    """One row per input row and name it mentions; rows naming none vanish."""
    return (df.withColumn(out_col, F.explode(mentioned(F.col(text_col), names, ignore_case)))
            .where(F.col(out_col).isNotNull()))


#: Names that every task can hold, so that texts need not be shuffled to meet them.
NAMES_HELD = 200_000


def tag_listed_names(df: DataFrame, names: DataFrame, text_col: str = "body", out_col: str = "name",
                     ignore_case: bool = False, whole_words: bool = False) -> DataFrame:
    """``tag_mentions`` for a table of names of any size (its first column).

    Every stretch of a text that starts with a name's first character and is as long as some
    name is looked up in the table by one join, so the work per text does not grow with the
    number of names. Up to ``NAMES_HELD`` names are sent to all tasks; with more, the stretches
    are shuffled. With ``whole_words``, no letter, digit or underscore may touch the name.
    Rows without text and empty or missing names match nothing. Select only the columns
    needed: each row is copied for every stretch that is looked up.
    """
    names = names.select(F.col(names.columns[0]).alias(out_col)).where(F.length(out_col) > 0).distinct()
    names = names.withColumn("_stretch", F.lower(out_col) if ignore_case else F.col(out_col))
    # At most one entry per character of the script, and one per length of a name.
    firsts, lengths, number = names.agg(F.collect_set(F.substring("_stretch", 1, 1)),
                                        F.collect_set(F.length("_stretch")), F.count("*")).first()
    if number <= NAMES_HELD:
        names = F.broadcast(names)
    text = F.lower(text_col) if ignore_case else F.col(text_col)
    first = "[" + "".join(f"\\x{{{ord(char):X}}}" for char in firsts) + "]"
    before, after = ("(?<![A-Za-z0-9_])", "(?![A-Za-z0-9_])") if whole_words else ("", "")
    # Only looking ahead, a match takes up no text, so stretches may overlap.
    stretches = [F.regexp_extract_all(text, F.lit(f"(?s){before}(?=({first}.{{{size - 1}}}){after})"), F.lit(1))
                 for size in sorted(lengths)]
    found = F.array_distinct(F.concat(*stretches)) if stretches else F.array().cast("array<string>")
    return df.withColumn("_stretch", F.explode(found)).join(names, "_stretch").drop("_stretch")


def with_post_time(df: DataFrame, raw: str = "created_utc") -> DataFrame:
    """Add created (bigint epoch seconds or null) and ts (UTC timestamp or null)."""
    secs = epoch_seconds(raw)
    return df.withColumn("created", secs).withColumn("ts", F.timestamp_seconds(F.col("created")))


def entity_year_grid(candidates: DataFrame, first_year: int, last_year: int,
                     name_col: str = "full_name") -> DataFrame:
    """Every candidate paired with every year, built without a cross join."""
    return (candidates.select(F.col(name_col).alias("candidate"))
            .where(F.col("candidate").isNotNull()).distinct()
            .select("candidate", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
                    .alias("year")))


def fill_grid(counts: DataFrame, grid: DataFrame, keys: Sequence[str],
              value_cols: Sequence[str]) -> DataFrame:
    """Left-join counts onto the grid, turning missing counts into 0."""
    joined = grid.join(counts, list(keys), "left")
    return joined.select(*keys, *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v)
                                  for v in value_cols])
