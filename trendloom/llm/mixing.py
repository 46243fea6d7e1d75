"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words; its documents are then expected to appear
target / size times each. The expected copies are summed up along the source, a random
offset is added once, and a document is taken once for every whole number that its stretch
of the sum crosses. Documents lie in order of size, so that each stretch of the order
gives its share and the words taken come within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.sequence import rank_within_groups
from trendloom.session import checkpointed

#: Parts into which one expected copy is divided; whole numbers keep the sums exact.
PART_BITS = 24
PARTS = 1 << PART_BITS
WORDS = r"[^\x20\x09-\x0D]+"


def n_words(text: str | Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    All targets together make ``share`` times all sizes. The sources, in code-point order
    with null last, weigh ``weights``, repeating. No target exceeds ``most`` times its
    source's size; what is above goes to the other sources by weight.
    """
    ranked = rank_within_groups(sources.withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc_nulls_last()], "_rank", "long")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = checkpointed(ranked.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * most).alias("_cap")))
    # Words for each unit of weight; it rises as long as further sources reach their cap.
    level, rising = 0.0, True
    while rising:
        capped = F.col("_cap") <= F.col("_weight") * level
        total, full, open_weight = weighed.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("_cap"))), F.sum(F.when(~capped, F.col("_weight")))).first()
        before, level = level, ((total or 0) * share - (full or 0)) / open_weight if open_weight else level
        rising = level > before * (1 + 1e-12)
    return weighed.select("source", "source_size", F.least("_cap", F.col("_weight") * level).alias("target"))


def mix_sources(docs: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id", seed: int = 0,
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each row of ``docs``, whose column ``size`` counts its words.

    Adds ``source_size``, ``target`` (both of the row's source) and ``copies``; columns of
    these names are replaced. Null is a source like any other, and a null size is 0.
    Repeated rows count one by one. The same rows give the same mix again; of rows equal
    in source, size and key it can be either. An empty table gives an empty one.
    """
    added = ("source_size", "target", "copies")
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    rows = docs.select(F.struct(F.col(source).alias("source")).alias("group"), words.alias("words"), F.col(key).alias("id"),
                       F.struct(*[c for c in docs.columns if c not in added]).alias("doc"))
    ranked = rank_within_groups(rows, ["group"], [F.col("words"), F.xxhash64(F.lit(seed), "id"), F.col("id")], "place", "long")
    sources = ranked.groupBy("group").agg(F.sum("words").alias("source_size")).select("group.source", "source_size")
    targets = source_targets(sources, weights, share, most).select(F.struct("source").alias("group"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * PARTS)).otherwise(0).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "group"), F.lit(PARTS))
    end = F.col("place") * F.col("rate") + F.col("offset")
    copies = F.shiftright(end, PART_BITS) - F.shiftright(end - F.col("rate"), PART_BITS)
    # One source can hold a third of all rows, so each of its rows meets one of 64 equal rows of targets.
    targets = targets.select("*", rate.alias("rate"), offset.alias("offset"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("salt"))
    return (ranked.withColumn("salt", F.pmod("place", F.lit(64)).cast("int")).join(targets, ["group", "salt"])
            .select("doc.*", "source_size", "target", copies.cast("long").alias("copies")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Every row of a mix as often as it is taken, numbered from 0 in ``copy``."""
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)))
            .drop("copies"))
