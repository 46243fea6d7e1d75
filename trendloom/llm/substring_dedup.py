"""Substring de-duplication: remove every long run of words that occurs elsewhere too.

Each window of words belongs to the smallest hash among its short word runs, its anchor.
Equal windows have equal anchors, so the windows of one anchor, which follow each other as
a passage, are all that has to meet. Anchors that occur once are done with. Passages that
occur as a whole several times are repeated throughout. The rest form reference shards, one
for each anchor: a suffix automaton takes in the passages one after another, each is first
streamed through it for its matching statistics, and windows matched in full are removed.
An anchor with very many different passages (the edge of a text that everybody quotes) is
cut into single windows, which are counted instead, so that no shard outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import hash_words, map_arrow, text_slices, texts_as_bytes, window_hashes
from trendloom.session import run_dir

#: Words of an anchor, and different passages that one automaton takes in.
ANCHOR, SHARD = 8, 300


def passages(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each passage of a text."""
    if len(hashes) < window:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    grams = window_hashes(hashes, ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR + 1)
    at = np.arange(len(inside)) + np.concatenate([inside[i:i + 65536].argmin(axis=1) for i in range(0, len(inside), 65536)])
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return grams[at[first]], first, np.diff(np.append(first, len(at)))


class SuffixAutomaton:
    """All substrings of the passages taken in so far, and where each was first seen."""

    def __init__(self):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length, self.seen = [-1], [0], [(-1, -1)]
        self.last = 0

    def add(self, symbol: int, place: tuple[int, int]) -> None:
        step, link, length = self.step, self.link, self.length
        new, at = len(step), self.last
        step.append({})
        length.append(length[at] + 1)
        link.append(0)
        self.seen.append(place)
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            follower = step[at][symbol]
            if length[at] + 1 == length[follower]:
                link[new] = follower
            else:
                copy = len(step)
                step.append(dict(step[follower]))
                length.append(length[at] + 1)
                link.append(link[follower])
                self.seen.append(self.seen[follower])
                while at >= 0 and step[at].get(symbol) == follower:
                    step[at][symbol] = copy
                    at = link[at]
                link[follower] = link[new] = copy
        self.last = new

    def matches(self, symbols: list[int], least: int) -> Iterator[tuple[int, tuple[int, int]]]:
        """Ends of the substrings of ``least`` symbols seen before, and where they were."""
        state = size = 0
        for end, symbol in enumerate(symbols):
            while state and symbol not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.step[state]:
                state = self.step[state][symbol]
                size += 1
            if size >= least:
                yield end, self.seen[state]


def repeated_windows(texts: list[np.ndarray], window: int) -> list[list[int]]:
    """Of each passage of a shard, the first words of the windows that others hold too."""
    automaton, found = SuffixAutomaton(), [set() for _ in texts]
    for number, text in enumerate(texts):
        symbols = text.tolist()
        for end, (other, other_end) in automaton.matches(symbols, window):
            found[number].add(end - window + 1)
            found[other].add(other_end - window + 1)
        for end, symbol in enumerate(symbols):
            automaton.add(symbol, (number, end))
        automaton.add(-number - 1, (number, len(symbols)))  # no match runs on into the next passage
    return [sorted(f) for f in found]


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write to the session's shared folder and read back: lost executors don't repeat the work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _all_passages(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, columns = [], ([], [], [], [])
            for i, text in enumerate(texts_as_bytes(batch)):
                hashes = hash_words(text.split())
                anchors, first, n = passages(hashes, window)
                raw = memoryview(hashes.tobytes())
                whole = [xxhash.xxh64_intdigest(raw[8 * a:8 * (a + b + window - 1)])
                         for a, b in zip(first.tolist(), n.tolist(), strict=True)]
                rows.append(np.full(len(first), i))
                for column, part in zip(columns, (anchors, np.array(whole, np.uint64), first, n), strict=True):
                    column.append(part)
            own = batch.select(["id", "text_hash"]).take(pa.array(np.concatenate(rows)))
            anchors, whole, first, n = map(np.concatenate, columns)
            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32))],
                ["id", "text_hash", "anchor", "passage", "first", "n"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_arrow(texts, run, f"id {kind}, text_hash long, anchor long, passage long, first int, n int")


def _contested(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Windows of the ``wanted`` passages that another passage of their anchor holds.

    ``wanted`` has one place of each passage and whether its anchor is ``hot``. Returns
    ``passage`` and the windows' first words, counted from the passage's start, as ``at``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, places in zip(texts_as_bytes(batch), batch.column("places").to_pylist(), strict=True):
                hashes = hash_words(text.split())
                for p in places:
                    part = hashes[p["first"]:p["first"] + p["n"] + window - 1]
                    if p["hot"]:
                        rows += [(w, p["passage"], i, p["times"], None) for i, w in
                                 enumerate(window_hashes(part, window).view(np.int64).tolist())]
                    else:
                        rows.append((p["anchor"], p["passage"], None, p["times"], part.tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["shard", "passage", "at", "times", "words"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, names, words = None, [], []

        def finish() -> pa.RecordBatch:
            found = repeated_windows(words, window) if len(words) > 1 else [[]] * len(words)
            return pa.RecordBatch.from_arrays([pa.array([p for p, f in zip(names, found, strict=True) for _ in f], pa.int64()),
                                               pa.array([i for f in found for i in f], pa.int32())], ["passage", "at"])

        for batch in batches:
            for key, passage, raw in zip(*(batch.column(c).to_pylist() for c in ("shard", "passage", "words")), strict=True):
                if key != shard:
                    yield finish()
                    shard, names, words = key, [], []
                names.append(passage)
                words.append(np.frombuffer(raw, np.uint64))
        yield finish()

    places = wanted.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("anchor", "passage", "first", "n", "times", "hot")).alias("places"))
    joined = texts.join(places, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("text", "places")
    pieces = _saved(map_arrow(joined, cut, "shard long, passage long, at int, times long, words binary"), "passages")
    shards = pieces.where("words is not null").select("shard", "passage", "words").repartition("shard").sortWithinPartitions("shard")
    single = pieces.where("words is null").select("shard", "passage", "at", "times")
    often = single.groupBy("shard").agg(F.sum("times").alias("n")).where("n > 1").select("shard")
    return map_arrow(shards, match, "passage long, at int").union(single.join(often, "shard").select("passage", "at"))


def remove_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id") -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts anywhere else.

    Words are parted by ASCII white space; windows are judged on the input. Returns ``key``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces. Null and empty
    texts have no words. Every row counts as a text of its own, so all long runs of an
    exactly repeated row go.
    """
    texts = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    every = _saved(_all_passages(texts, window), "anchors")
    common = every.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    shared = _saved(every.join(common, "anchor"), "shared-anchors")
    kinds = shared.groupBy("anchor", "passage").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "text_hash", "first", "n")).alias("place"))
    kinds = _saved(kinds, "kinds")
    variety = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(variety, "anchor").select("anchor", "passage", "times", "place.*", (F.col("kinds") > SHARD).alias("hot"))
    whole = shared.join(kinds.where("times > 1").select("anchor", "passage"), ["anchor", "passage"]).select("id", "text_hash", "first", "n")
    part = _contested(texts, wanted, window).join(
        kinds.where("times = 1").select("passage", "place.id", "place.text_hash", "place.first"), "passage").select(
        "id", "text_hash", (F.col("first") + F.col("at")).alias("first"), F.lit(1).alias("n"))
    marks = whole.union(part).groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("first", "n")).alias("marks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            totals, gone, kept = [], [], []
            for text, marks in zip(texts_as_bytes(batch), batch.column("marks").to_pylist(), strict=True):
                words = text.split()
                cover = np.zeros(len(words) + 1, np.int64)
                for m in marks or ():
                    cover[m["first"]] += 1
                    cover[m["first"] + m["n"] + window - 1] -= 1
                stay = np.cumsum(cover[:-1]) == 0
                totals.append(len(words))
                gone.append(int(len(words) - stay.sum()))
                kept.append(b" ".join([w for w, s in zip(words, stay.tolist(), strict=True) if s] if marks else words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], [key, "n_words", "n_removed", "text"])

    kind = docs.schema[key].dataType.simpleString()
    joined = texts.join(marks, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select("id", "text", "marks")
    return map_arrow(joined, run, f"`{key}` {kind}, n_words long, n_removed long, text string")
