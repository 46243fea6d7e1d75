"""Benchmark decontamination: an FM-index of each shard of training text, searched backwards.

Every task indexes its share of the documents and looks up the word windows of the
benchmark items. The index is a Burrows-Wheeler transform of word numbers with a wavelet
matrix for rank queries and every eighth suffix position; all windows are searched at
once, word by word from their ends. Words that no item has can't be part of a match, so a
shard's index holds only the runs of benchmark words that are long enough for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, text_slices, texts_as_bytes

#: Benchmark text, in characters, that is sent to the executors at once. Every character
#: takes about 100 bytes in each Python worker.
BLOCK_CHARS = 4_000_000

#: Keeps digits, letters and all of non-ASCII; lower-cases A-Z; the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WaveletMatrix:
    """Rank and access over a sequence of small integers, one bit plane after another."""

    def __init__(self, values: np.ndarray, levels: int):
        self.shifts = range(levels - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            bits = (values >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the matching end."""
        start, end = np.zeros_like(ends), ends
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros, strict=True):
            bit = ((symbols >> shift) & 1).astype(bool)
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros(len(at), np.int64)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at]
            found = 2 * found + bit
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return found


class FMIndex:
    """Finds word sequences in a text of word numbers; 0 parts the text's runs."""

    STEP = 8

    def __init__(self, text: np.ndarray, vocabulary: int):
        text = np.append(text + 1, 0)  # the end mark is a symbol of its own
        order = self._suffixes(text)
        self.bwt = WaveletMatrix(text[order - 1], int(vocabulary + 1).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=vocabulary + 2))])
        self.sampled = np.where(order % self.STEP == 0, order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; the last symbol is the only 0."""
        n = len(text)
        rank = text.astype(np.int64)
        span = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:-span or n] = rank[span:] + 1 if span < n else 0
            pair = rank * (max(n, int(rank.max())) + 2) + following
            order = np.argsort(pair, kind="stable")
            ordered = pair[order]
            fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                return order
            span *= 2

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions of all occurrences and the phrase of each; phrases are right-aligned."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled), np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for back in range(1, phrases.shape[1] + 1):
            symbols = phrases[alive, -back] + 1
            low = self.smaller[symbols] + self.bwt.rank(symbols, low)
            high = self.smaller[symbols] + self.bwt.rank(symbols, high)
            full = (lengths[alive] == back) & (high > low)
            found.append((alive[full], low[full], high[full]))
            go = (lengths[alive] > back) & (high > low)
            alive, low, high = alive[go], low[go], high[go]
            if not len(alive):
                break
        phrase, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return self._locate(rows), np.repeat(phrase, counts)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk back through the text until a sampled suffix gives the position."""
        at, steps, rows = np.full(len(rows), -1, np.int64), 0, rows.copy()
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows[open_]]
            hit = known >= 0
            at[open_[hit]] = known[hit] + steps
            open_ = open_[~hit]
            symbols = self.bwt.access(rows[open_])
            rows[open_] = self.smaller[symbols] + self.bwt.rank(symbols, rows[open_])
            steps += 1
        return at


class Phrases:
    """The distinct windows of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words((text or "").encode())]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + size]), set()).add(item)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.ids = np.array([[0] * (size - len(p)) + list(p) for p in owners], np.int64).reshape(-1, size)
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0

    def find(self, docs: list[list[bytes]]) -> list[tuple[np.ndarray, set[str]]]:
        """Of each document: which words lie in an occurrence, and the items that occur."""
        ends = np.cumsum([len(d) + 1 for d in docs])
        ids = np.zeros(ends[-1] if docs else 0, np.int64)
        for end, words in zip(ends, docs, strict=True):
            ids[end - 1 - len(words):end - 1] = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        hits, owned = np.zeros(len(ids) + 1, np.int64), [set() for _ in docs]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long_ = stops - starts >= self.shortest
        starts, stops = starts[long_], stops[long_]
        if len(self.ids) and len(starts):
            # The runs side by side, each with the 0 that follows it, and where each word came from.
            sizes = stops - starts + 1
            origin = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            at, phrase = FMIndex(ids[origin], len(self.vocabulary)).search(self.ids, self.lengths)
            at = origin[at]
            np.add.at(hits, at, 1)
            np.add.at(hits, at + self.lengths[phrase], -1)
            doc = np.searchsorted(ends, at, side="right")
            for d, p in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
                owned[d].update(self.owners[p])
        covered = np.cumsum(hits) > 0
        return [(covered[end - 1 - len(words):end - 1], found)
                for end, words, found in zip(ends, docs, owned, strict=True)]


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's items, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + chars // BLOCK_CHARS
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block) for block in range(n)]


def _broadcast(block: DataFrame, size: int) -> Broadcast[Phrases]:
    return block.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in block.collect()], size))


def _ranges(hit: np.ndarray) -> list[list[int]]:
    """Start and end of every run of marked words."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2).tolist()


_SPANS = pa.list_(pa.list_(pa.int64()))


def _search(docs: DataFrame, block: DataFrame, size: int) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items`` of one block in place of ``text``."""
    shared = _broadcast(block, size)
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [plain_words(t) for t in texts_as_bytes(batch)]
            found = shared.value.find(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([_ranges(hit) for hit, _ in found], _SPANS), pa.array([sorted(i) for _, i in found], pa.list_(pa.string()))],
                [*others, "n_words", "spans", "items"])

    return map_arrow(docs, run, _schema(docs.select(others)))


def _schema(others: DataFrame) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema]
    return ", ".join([*fields, "n_words long, spans array<array<long>>, items array<string>"])


def _search_all(docs: DataFrame, blocks: list[DataFrame], size: int, key: str) -> DataFrame:
    """What all blocks together mark in each different text of a ``key``.

    Every block is searched in the whole texts. Returns ``key``, ``text_hash``, ``copies``
    (how many rows are alike), ``n_words``, ``spans`` and ``items``.
    """
    texts = docs.select(key, F.xxhash64("text").alias("text_hash"), "text")
    found = reduce(DataFrame.union, (_search(texts, block, size) for block in blocks)).groupBy(key, "text_hash").agg(
        (F.count("*") / len(blocks)).cast("int").alias("copies"), F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for n, spans in zip(batch.column("n_words").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                hit = np.zeros(n, bool)
                for start, end in spans:
                    hit[start:end] = True
                merged.append(_ranges(hit))
            yield batch.set_column(batch.schema.get_field_index("spans"), "spans", pa.array(merged, _SPANS))

    return map_arrow(found, merge, _schema(found.select(key, "text_hash", "copies")))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, key: str = "doc_id") -> DataFrame:
    """Benchmark passages in every document, one row for each row of ``docs``.

    Returns ``key``, ``n_words``, ``spans`` (merged word ranges, end exclusive) and
    ``items`` (ids as strings, sorted). A window is ``size`` consecutive words of an item,
    or the whole item if it is shorter. Null texts have no words; items without words never
    occur.
    """
    blocks = _blocks(benchmark)
    if len(blocks) == 1:
        return _search(docs.select(key, "text"), blocks[0], size)
    return _search_all(docs, blocks, size, key).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        key, "n_words", "spans", "items")


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, key: str = "doc_id") -> DataFrame:
    """``docs`` with the benchmark passages cut out of ``text``; all rows and columns stay.

    Only texts that hold a passage change. Passages are searched in the whole texts before
    anything is cut, so those that overlap go entirely.
    """
    blocks, columns = _blocks(benchmark), docs.columns

    def cut(batch: pa.RecordBatch, spans: list[list[list[int]] | None]) -> pa.RecordBatch:
        if not any(spans):
            return batch
        texts = [cut_words(t, s).decode() if s else old for t, s, old in
                 zip(texts_as_bytes(batch), spans, batch.column("text").to_pylist(), strict=True)]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    if len(blocks) == 1:
        shared = _broadcast(blocks[0], size)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = shared.value.find([plain_words(t) for t in texts_as_bytes(batch)])
                yield cut(batch, [_ranges(hit) for hit, _ in found])

        return map_arrow(docs, run, docs.schema)

    def run_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield cut(batch.select(columns), batch.column("_spans").to_pylist())

    found = _search_all(docs, blocks, size, key).where("size(spans) > 0").select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    marked = docs.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64("text") == F.col("_hash")), "left")
    return map_arrow(marked.select(*docs.columns, "_spans"), run_marked, docs.schema)


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the spans and without what stands between two of them."""
    plain = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], plain, [0]])))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]])
