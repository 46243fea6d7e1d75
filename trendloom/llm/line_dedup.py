"""Line de-duplication by winnowing: later copies of runs of lines are deleted.

A text is its sequence of line hashes. A unit is the shortest stretch of lines from some
line on that has at least ``noise`` words. Of all units inside each shortest stretch of
``guarantee`` words, the one with the smallest hash is kept as a fingerprint. Two texts
that share a run of lines with ``guarantee`` words therefore share a fingerprint, though
only a fraction of the positions is stored. Each fingerprint that occurs twice is extended
both ways to all shortest runs of ``guarantee`` words around it. A run is deleted if one
earlier place holds all of it; words before and after a fingerprint that come from two
different places are never added up. Runs meet only in minima by hash, so a line that a
third of all texts share costs one row for each of them, never pairs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, text_slices, texts_as_bytes
from trendloom.session import checkpointed

FINGERPRINT = "id {kind}, text_hash long, unit long, runs array<struct<key:long,first:int,last:int>>"


def _digest(*hashes: int | bytes) -> int:
    """Signed 64-bit digest of a sequence of line hashes."""
    raw = b"".join(h if isinstance(h, bytes) else h.to_bytes(8, "little") for h in hashes)
    return xxhash.xxh64_intdigest(raw) - (1 << 63)


def _reach(words: list[int], start: int, least: int) -> int:
    """The last line of the shortest stretch from ``start`` with ``least`` words, or the length."""
    total = 0
    for i in range(start, len(words)):
        total += words[i]
        if total >= least:
            return i
    return len(words)


def fingerprints(text: bytes, noise: int, guarantee: int) -> Iterator[tuple]:
    """Selected units of a text: digest, and (digest, first line, last line) of the runs around them.

    These are the runs of ``guarantee`` words that hold the unit and lose that size without
    their first or without their last line. All longer runs consist of such ones. Line
    numbers count all lines; lines without words belong to no unit.
    """
    numbers, hashes, words = [], [], []
    for number, line in enumerate(text.split(b"\n")):
        parts = line.split()
        if parts:
            numbers.append(number)
            hashes.append(xxhash.xxh64_intdigest(b" ".join(parts)))
            words.append(len(parts))
    ends, units = [], []
    for i in range(len(words)):
        end = _reach(words, i, noise)
        if end == len(words):
            break
        ends.append(end)
        units.append(_digest(*hashes[i:end + 1]))
    chosen = set()
    for i in range(len(units)):
        stretch = _reach(words, i, guarantee)
        if stretch == len(words):
            break
        last = i
        while last + 1 < len(units) and ends[last + 1] <= stretch:
            last += 1
        chosen.add(min(range(i, last + 1), key=lambda k: (units[k], -k)))
    before = [0, *accumulate(words)]  # words before each line
    for i in sorted(chosen):
        runs = set()
        for start in range(i, -1, -1):  # as short as possible from each start
            end = max(bisect_left(before, before[start] + guarantee), ends[i] + 1)
            if end <= len(words):
                runs.add((start, end))
            if before[ends[i] + 1] - before[start] >= guarantee:
                break
        for end in range(ends[i] + 1, len(words) + 1):  # and up to each end
            start = min(bisect_right(before, before[end] - guarantee) - 1, i)
            if start >= 0:
                runs.add((start, end))
            if before[end] - before[i] >= guarantee:
                break
        yield units[i], [(_digest(*hashes[a:b]), numbers[a], numbers[b - 1]) for a, b in sorted(runs)]


def repeated_runs(docs: DataFrame, key: str = "doc_id", noise: int = 25, guarantee: int = 50) -> DataFrame:
    """Line ranges to delete: ``id``, ``text_hash`` and ``runs`` (first and last line, from 0).

    Earlier means a smaller id, or the same id and lines that end before the run begins.
    Rows with equal id and text are one document and share a result. Null texts have no lines.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
        for batch in text_slices(batches):
            owners, units, runs = [], [], []
            for i, text in enumerate(texts_as_bytes(batch)):
                for unit, around in fingerprints(text, noise, guarantee):
                    owners.append(i)
                    units.append(unit)
                    runs.append([dict(zip(("key", "first", "last"), r, strict=True)) for r in around])
            own = batch.select(["id", "text_hash"]).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(units, pa.int64()), pa.array(runs, run_type)],
                                             ["id", "text_hash", "unit", "runs"])

    prints = checkpointed(map_arrow(docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_hash"), "text"),
                                    run, FINGERPRINT.format(kind=kind)))
    often = prints.groupBy("unit").count().where("count > 1").drop("count")
    # Fingerprints close to each other share runs.
    runs = (prints.join(often, "unit").select("id", "text_hash", F.explode("runs").alias("run"))
            .select("id", "text_hash", "run.*").distinct())
    origins = runs.groupBy("key").agg(F.min(F.struct("id", "first", "last")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    apart = ~F.col("id").eqNullSafe(F.col("origin.id")) | (F.col("first") > F.col("origin.last"))
    return (runs.join(origins, "key").where(apart).groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def _marked(docs: DataFrame, key: str, noise: int, guarantee: int) -> DataFrame:
    """The rows of ``docs`` in ``doc``, their ``own`` id and text hash, and the lines to keep.

    ``kept_lines`` is null where nothing goes.
    """
    runs = repeated_runs(docs, key, noise, guarantee).select(F.struct("id", "text_hash").alias("own"), "runs")
    rows = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64("text").alias("text_hash")).alias("own"), F.struct("*").alias("doc"))
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.exists(
        F.col("runs"), lambda r: i.between(r["first"], r["last"])))
    return rows.join(runs, "own", "left").select("own", "doc", F.when(F.col("runs").isNotNull(), kept).alias("kept_lines"))


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", noise: int = 25, guarantee: int = 50) -> DataFrame:
    """``docs`` without the runs of lines that an earlier place holds; all columns stay.

    Texts of which nothing is left but blank lines go, as they only repeat others. Texts
    without repeated runs, null and empty ones included, stay as they are. Of rows that
    are equal in id and text, one stays.
    """
    text = F.array_join("kept_lines", "\n")
    copy = F.row_number().over(Window.partitionBy("own").orderBy("own"))
    return (_marked(docs, key, noise, guarantee).withColumn("copy", copy)
            .where((F.col("copy") == 1) & (F.col("kept_lines").isNull() | text.rlike(r"[^\x20\x09-\x0D]")))
            .select(*[F.coalesce(text, "doc.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def line_report(docs: DataFrame, key: str = "doc_id", noise: int = 25, guarantee: int = 50) -> DataFrame:
    """Every document with ``n_lines``, ``n_removed`` and the ``text`` that is left."""
    lines = F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0))
    return _marked(docs.select(key, "text"), key, noise, guarantee).select(
        F.col("doc")[key].alias(key), F.when(F.col("doc.text").isNull(), 0).otherwise(lines).cast("long").alias("n_lines"),
        F.when(F.col("kept_lines").isNull(), 0).otherwise(lines - F.size("kept_lines")).cast("long").alias("n_removed"),
        F.coalesce(F.array_join("kept_lines", "\n"), F.col("doc.text")).alias("text"))
