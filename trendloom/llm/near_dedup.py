"""Near-duplicate documents: banded MinHash candidates, verified by sequential Bayesian tests.

Texts are compared as sets of word shingles. Equal sets are merged first, so copies cost
nothing further. The others meet in the buckets of banded signatures. First every set is
checked against one centre of its buckets, which joins most large groups with a number of
pairs linear in their size. Then the buckets that still span several components are
searched fully: signatures are compared batch by batch, and a pair is given up as soon as
the posterior probability that it reaches the threshold falls below ``MISS``. Whatever
survives is verified on the full shingle sets, and the links form the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import hash_words, map_arrow, mix, text_slices, texts_as_bytes, window_hashes
from trendloom.session import checkpointed

#: Signature length, hashes in a band, and the accepted chance that a pair at the threshold shares no band.
HASHES, ROWS, APART = 256, 4, 4e-7
#: Hashes compared before each Bayesian decision, and the accepted chance to lose a pair in all of them.
BATCH, MISS = 32, 1e-6
#: Members of a bucket that one task compares with each other.
BLOCK = 4000
#: Links that one task takes in when components are formed.
TASK_LINKS = 100_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles, or of all its words if fewer."""
    hashes = hash_words(text.translate(_LOWER).split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signature(values: np.ndarray) -> bytes:
    """MinHash signature of a set, 16 bits for each hash function."""
    lows = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 2048):  # small tables stay in the processor's cache
        lows = np.minimum(lows, (values[at:at + 2048, None] * _FACTORS).min(axis=0))
    return (mix(lows) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def band_count(threshold: float) -> int:
    """How many bands a pair needs to meet in one: 20 for a similarity of 0.85, 28 for 0.8."""
    bands = ceil(log(APART) / log(1 - threshold**ROWS)) if threshold < 1 else 1
    if bands * ROWS > HASHES:
        raise ValueError(f"signatures of {HASHES} hashes are too short for a threshold of {threshold}")
    return bands


def least_matches(threshold: float) -> list[tuple[int, int]]:
    """After how many hashes how many must agree for a pair to stay.

    With a uniform prior the chance that a pair with m of n equal hashes reaches the
    threshold t is P(Binomial(n + 1, t) <= m).
    """
    steps = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS / (HASHES // BATCH):
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _sketches(docs: DataFrame, key: str, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, digests, signatures = [], [], []
            for text in texts_as_bytes(batch):
                values = shingles(text, size)
                counts.append(len(values))
                digests.append(xxhash.xxh64_intdigest(values.tobytes()) - (1 << 63))
                signatures.append(signature(values) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(signatures, pa.binary())], ["id", "text_hash", "n_shingles", "node", "signature"])

    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(
        docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_hash"), "text"), run,
        f"id {kind}, text_hash long, n_shingles long, node long, signature binary")


def _full_sets(docs: DataFrame, wanted: DataFrame, key: str, size: int) -> DataFrame:
    """Shingle sets and signatures of the ``wanted`` nodes, each from one document that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([shingles(t, size).tobytes() for t in texts_as_bytes(batch)], pa.binary())],
                ["node", "signature", "shingles"])

    texts = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    chosen = (texts.join(wanted.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")) & (texts.text_hash == wanted.text_hash))
              .dropDuplicates(["node"]).select("node", "signature", "text"))
    return map_arrow(chosen, run, "node long, signature binary, shingles binary")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_overlap(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), percent) for one, other in
                    zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
            .select("a", "b", "one", "other"))
    return map_arrow(both, run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Component of every node of the links (a, b): columns ``node`` and ``component``.

    Alternates two steps that hang neighbours onto the smallest one they know, until
    nothing changes. Neighbourhoods are only ever reduced to their minima. The number of
    tasks follows that of the links, so few links need no shuffle in any round.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = 1 + links.count() // TASK_LINKS
    links = links.coalesce(tasks)
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    while True:
        both = links.select(F.inline(ways))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")).select("hub", F.least("hub", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        kept = links.join(least, F.col("a") == F.col("hub")).select("a", F.col("low").alias("b"))
        large = large.union(kept).coalesce(tasks).where("a <> b").distinct()
        lowest = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(lowest, F.col("a") == F.col("hub"))
        following = checkpointed(small.select("a", F.col("low").alias("b")).union(
            small.where("b <> low").select("b", "low")).coalesce(tasks).distinct()).coalesce(tasks)
        # Done when every node hangs on only one other, and none of those hangs itself.
        places = (following.select(F.inline(F.array(
            F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
            F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))))
            .groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")))
        if places.where("hangs + holds > 1").isEmpty():
            return following.select(F.inline(F.array(
                F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
                F.struct(F.col("b").alias("node"), F.col("b").alias("component"))))).distinct()
        links = following


def _stars(members: DataFrame) -> DataFrame:
    """For every node a pair (a, b) with a centre of its buckets.

    A bucket's centre is its member with the largest buckets overall: the text that the
    others were made from, rather than one far off. Of the centres that a node meets, the
    one in most bands is the most similar.
    """
    sizes = members.groupBy("bucket", "band").agg(F.count("*").alias("n"))
    weights = members.join(sizes, ["bucket", "band"]).groupBy("node").agg(F.sum("n").alias("weight"))
    centres = (members.join(weights, "node").groupBy("bucket", "band")
               .agg(F.max(F.struct("weight", "node")).alias("c")).select("bucket", "band", F.col("c.node").alias("b")))
    met = members.join(centres, ["bucket", "band"]).where("node <> b").groupBy("node", "b").count()
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _overlap(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    both = len(one) + len(other) - len(np.union1d(one, other))
    return 100 * both >= percent * (len(one) + len(other) - both)


class Groups:
    """Components within one task."""

    def __init__(self, labels: list[int]):
        self.labels = np.unique(labels, return_inverse=True)[1]

    def join(self, i: int, j: int) -> None:
        self.labels[self.labels == self.labels[j]] = self.labels[i]


def _crossing_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join the components which still meet in a bucket.

    ``members`` has ``bucket``, ``band``, ``node`` and ``component``; ``sets`` the signature
    and shingles of every node, which only members of the buckets to search get. Of buckets
    with the same members, that of the first band is searched for all of them. A bucket of more than ``BLOCK`` members is dealt to a task for every two of its blocks.
    Pairs that links found before already join are not compared.
    """
    steps, percent = least_matches(threshold), round(100 * threshold)

    def search(band: int, nodes: list[int], components_: list[int], owns: list[int], marks: np.ndarray,
               sets: list[bytes], apart: bool) -> Iterator[tuple[int, int]]:
        groups, owns = Groups(components_), np.array(owns)
        sets = [np.frombuffer(s, np.uint64) for s in sets]
        for k in range(len(nodes) - 1):
            rest = k + 1 + np.flatnonzero(groups.labels[k + 1:] != groups.labels[k])
            if apart:  # two blocks: pairs within one of them are another task's
                rest = rest[owns[rest] != owns[k]]
            matches, before = np.zeros(len(rest), np.int64), 0
            for n, least in steps:
                matches += (marks[rest, before:n] == marks[k, before:n]).sum(axis=1)
                stay = matches >= least
                rest, matches, before = rest[stay], matches[stay], n
                if not len(rest):
                    break
            if len(rest) and band:  # the first band that two signatures share decides about them
                same = (marks[rest, :band * ROWS] == marks[k, :band * ROWS]).reshape(len(rest), band, ROWS).all(axis=2)
                rest = rest[~same.any(axis=1)]
            for r in rest.tolist():
                if groups.labels[r] != groups.labels[k] and _overlap(sets[k], sets[r], percent):
                    groups.join(k, r)
                    yield nodes[k], nodes[r]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def finish() -> pa.RecordBatch:
            nodes, labels, owns, marks, sets = zip(*rows, strict=True)
            table = np.frombuffer(b"".join(marks), "<u2").reshape(-1, HASHES)
            links = list(search(current[1], nodes, labels, owns, table, sets, current[2] != current[3]))
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("bucket", "band", "i", "j", "node", "component", "own", "signature", "shingles")]
            for bucket, band, i, j, *row in zip(*columns, strict=True):
                if current != (bucket, band, i, j):
                    if len(rows) > 1:
                        yield finish()
                    current, rows = (bucket, band, i, j), []
                rows.append(row)
        if len(rows) > 1:
            yield finish()

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    crossing = members.groupBy("bucket", "band").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor("node").alias("one"), F.bit_xor(F.xxhash64("node")).alias("other")).where("low <> high")
    crossing = (crossing.groupBy("n", "one", "other").agg(F.min(F.struct("band", "bucket")).alias("first"))
                .select("first.bucket", "first.band", "n"))
    dealt = (members.join(crossing.select("bucket", "band", blocks.alias("blocks")), ["bucket", "band"])
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "node", "component", "own")
            .join(sets, "node")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "band", "i", "j"))
    return map_arrow(dealt, run, "a long, b long")


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id") -> DataFrame:
    """Group of every document: ``id``, ``text_hash``, ``n_shingles``, ``component`` and ``kept``.

    ``component`` is the smallest id that links lead to; ``kept`` marks the rows with that id.
    Links join texts with a Jaccard similarity of at least ``threshold`` (whole percents).
    Texts without words, null ones included, are linked with nothing. A row without an id
    is kept when it has no words or its whole group has no id. Rows that repeat an id are
    taken as one document each time, and share their fate if their texts are equal.
    """
    sketches = checkpointed(_sketches(docs, key, size))
    nodes = sketches.where("n_shingles > 0").dropDuplicates(["node"])
    keys = F.transform(F.sequence(F.lit(0), F.lit(band_count(threshold) - 1)), lambda b: F.struct(
        b.alias("band"), F.xxhash64(b, F.substring("signature", b * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("bucket")))
    banded = nodes.select("node", F.explode(keys).alias("k")).select("node", "k.*")

    shared = banded.groupBy("bucket", "band").count().where("count > 1").drop("count")
    members = checkpointed(banded.join(shared, ["bucket", "band"]).select("bucket", "band", "node"))
    wanted = members.select("node").distinct()
    sets = checkpointed(_full_sets(docs, nodes.join(wanted, "node").select("id", "text_hash", "node", "signature"), key, size))

    links = checkpointed(_verified(_stars(members), sets, threshold))
    grouped = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = components(links.union(_crossing_links(grouped, sets, threshold)))

    placed = sketches.drop("signature").join(found, "node", "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))).drop("component")
    lowest = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("lowest"))
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("lowest"))
    return placed.join(lowest, "group", "left").select(
        "id", "text_hash", "n_shingles", component.alias("component"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near copies; all columns stay."""
    gone = near_copies(docs, threshold, size, key).where("not kept").select(
        F.col("id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash"))
    return docs.join(gone, F.col(key).eqNullSafe(F.col("_gone_id")) & (F.xxhash64("text") == F.col("_gone_hash")), "left_anti")
