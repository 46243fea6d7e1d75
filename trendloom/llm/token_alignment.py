"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Each text gets one dictionary per tokenizer, from the
byte offset at which a token ends to the token's place; the keys that both share, sorted,
slice the two id lists into groups that cover the same bytes. The last tokens of a group
are linked. How often each pair of ids is linked in the whole corpus then tells which
partner of an id is its usual one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, text_slices
from trendloom.session import checkpointed, run_dir

#: Pairs that make up at least one in so many links are broadcast; there can be no more of them than this.
FREQUENT = 200_000
LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


def _byte_of_letter() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others take the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """Ids and token bytes of a byte-level vocabulary file, whose ids rise in the order of the merges."""

    #: How a text is cut before pairs of bytes are merged.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        from tiktoken import Encoding

        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, special = _byte_of_letter(), {t["id"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.encoding = Encoding(os.path.basename(path), pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode_spaces(" " + t) if LONG_SPACE.search(t) else self.encoding.encode_ordinary(" " + t) for t in texts]

    def _encode_spaces(self, text: str) -> list[int]:
        """The same ids from another library: the usual one fails on about a million spaces in a row."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids


class Pieces:
    """Ids and token bytes of a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        self.tokens = []
        for i in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(i)
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _encoders(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces]:
    """Both encoders; one set for each worker process."""
    return ByteLevel(byte_level), Pieces(pieces)


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens behind which both lists have covered the same bytes, one for each group."""
    place_a, place_b = ({end: place for place, end in enumerate(ends.tolist(), 1)} for ends in (ends_a, ends_b))
    # Dictionaries keep the order in which ends were added, so the shared ones come out sorted.
    shared = list(filter(place_a.__contains__, place_b))
    return tuple(np.fromiter(map(place.__getitem__, shared), np.int64, len(shared)) for place in (place_a, place_b))


class GroupPrinter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: every id has one text for each mark that can follow it."""

    def __init__(self, size_a: int, size_b: int):
        self.first_b = 2 * size_a
        self.texts = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for i in range(size) for mark in marks]

    def write(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        shown_a, shown_b = 2 * a, 2 * b + self.first_b
        shown_a[ends_a - 1] += 1
        shown_b[ends_b - 1] += 1
        row = np.empty(len(a) + len(b), np.int64)
        # Ids of one side follow those that the other side has in earlier groups (for b: in its own, too).
        row[np.arange(len(a)) + np.repeat(np.append(0, ends_b[:-1]), np.diff(ends_a, prepend=0))] = shown_a
        row[np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))] = shown_b
        return "".join(map(self.texts.__getitem__, row.tolist()))[:-1]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id") -> DataFrame:
    """Tokens of every text by both vocabularies, and how they belong together.

    Returns ``key``, ``n_a`` and ``n_b`` (tokens), ``groups`` (``a1,a2|b1;a3|b2,b3``, the
    ids of each group) and ``pairs`` (the linked ids of each group, as a * 2^32 + b). Texts
    that are null or empty, or whose bytes a tokenizer changes, have no tokens. Repeated
    rows are aligned one by one; further columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _encoders(byte_level, pieces)
        sizes_a, sizes_b = (np.array([len(t) for t in e.tokens]) for e in (a, b))
        printer, none = GroupPrinter(len(a.tokens), len(b.tokens)), np.zeros(0, np.int64)
        for batch in text_slices(batches, most=1 << 20):
            texts, rows, pairs = [t or "" for t in batch.column("text").to_pylist()], [], []
            for text, one, other in zip(texts, a.encode(texts), b.encode(texts), strict=True):
                whole = f" {text}".encode()
                if not text or any(b"".join(map(e.tokens.__getitem__, ids)) != whole for e, ids in ((a, one), (b, other))):
                    rows.append((0, 0, ""))
                    pairs.append(none)
                    continue
                one, other = np.array(one, np.int64), np.array(other, np.int64)
                ends_a, ends_b = align(np.cumsum(sizes_a[one]), np.cumsum(sizes_b[other]))
                rows.append((len(one), len(other), printer.write(one, other, ends_a, ends_b)))
                pairs.append((one[ends_a - 1] << 32) + other[ends_b - 1])
            listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32()), pa.array(np.concatenate([none, *pairs])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns, listed], [key, "n_a", "n_b", "groups", "pairs"])

    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, "text"), run, f"`{key}` {kind}, n_a long, n_b long, groups string, pairs array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Links of every id pair in the corpus, and whether no partner of its second id has more.

    Returns ``pair``, ``count`` and ``best``.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = checkpointed(counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    highest = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_alignment(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``pairs``.

    ``n_best`` counts the links whose pair is the most frequent one of its second id (ties
    included); ``count_sum`` adds up how often each link's pair occurs in the corpus.
    Frequent pairs are looked up in a broadcast table, which their least share bounds; the
    links of all other pairs are dealt by pair, where none of them can be a hot key.
    """
    spark, path = aligned.sparkSession, run_dir(aligned.sparkSession, "token_alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = checkpointed(link_counts(aligned))
    least = (counts.agg(F.sum("count")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(counts.where(F.col("count") >= least))
    links = aligned.select("row", F.explode("pairs").alias("pair")).join(frequent, "pair", "left")
    rare = (links.where("count is null").groupBy("row", "pair").agg(F.count("*").alias("n"))
            .join(counts.where(F.col("count") < least), "pair"))
    best = F.col("best").cast("long")
    sums = (links.where("count is not null").groupBy("row").agg(F.sum(best).alias("n_best"), F.sum("count").alias("count_sum"))
            .union(rare.groupBy("row").agg(F.sum(F.col("n") * best), F.sum(F.col("n") * F.col("count"))))
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.withColumn("n_links", F.size("pairs").cast("long")).drop("pairs").join(sums, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))
