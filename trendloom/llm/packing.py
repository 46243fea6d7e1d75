"""Best-fit packing of tokenised documents into fixed-length training sequences.

A grouping genetic algorithm packs the pieces: its genes are whole sequences. A child
takes the best-filled sequences of one parent into the other, drops the sequences that
now hold a piece twice, and best-fits the displaced pieces again. The pieces are dealt to
islands that evolve in parallel. Then elites stay and the rest migrates: well-filled
sequences are final, and the pieces of all others move on to fewer islands, until one
island packs the last of them or a round settles little. Islands never grow. An island
stops early when no packing could be shorter.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, text_slices
from trendloom.session import checkpointed

#: Pieces on one island, on average.
ISLAND = 20_000
#: How full a sequence must be to stay when the others migrate.
ELITE = 0.995


#: Letters with nothing but these marks behind them are encoded apart from the marks.
LETTERS_MARKS = r"^(?P<letters>\p{L}+)(?P<marks>[.,;:!?*#$%&|]*)$"


class WordEncoder:
    """Token ids of whole texts, as little-endian bytes, by encoding each word once.

    The tokenizer never joins text across a space or line end, nor letters with the marks
    behind them, and it ignores case. So the ids of a text are those of its words in a row,
    and "Word," shares those of "word". At most about ``most`` words are remembered.
    """

    def __init__(self, path: str, most: int = 400_000):
        # Read by the library when it first encodes; its threads would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = {}, np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Append the ids of new parts; plain words are encoded many at a time."""
        plain, other = [p for p in parts if p.isalpha()], [p for p in parts if not p.isalpha()]
        names, ids, sizes = [], [], []
        runs = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        for run, made in zip(runs, self.tokenizer.encode_batch_fast([" ".join(r) for r in runs], add_special_tokens=False), strict=True):
            row = np.array(made.ids, "<u4")
            counts = np.diff(np.flatnonzero(self.last[row]), prepend=-1)
            if len(counts) == len(run):
                names += run
                ids.append(row)
                sizes.append(counts)
            else:  # letters that the tokenizer itself splits
                other += run
        for part, made in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            names.append(part)
            ids.append(np.array(made.ids, "<u4"))
            sizes.append(np.array([len(made.ids)]))
        self.known.update(zip(names, range(len(self.known), len(self.known) + len(names)), strict=True))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([[], *sizes]).astype(np.int64))])

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        coded = parts.dictionary_encode()
        names = coded.dictionary.to_pylist()
        new = [n for n in names if n not in self.known]
        if new:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self.known) > self.most:
            self._forget()
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        split = pc.extract_regex(coded.dictionary, LETTERS_MARKS)
        letters = pc.ascii_lower(pc.coalesce(pc.struct_field(split, "letters"), coded.dictionary))
        marks = pc.fill_null(pc.struct_field(split, "marks"), "")
        parts = np.stack([self._numbers(letters), self._numbers(marks)], axis=1)[coded.indices.to_numpy()].ravel()
        starts, sizes = self.ends[parts], self.ends[parts + 1] - self.ends[parts]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[2 * words.offsets.to_numpy().astype(np.int64)]
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, which later tasks use again."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1,
                 key: str = "doc_id") -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut what is longer than ``length``.

    Returns ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit values). Null and empty texts give one piece with the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches):
            rows, parts = [], []
            for i, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append(i)
                    parts.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*parts, strict=True), (pa.int32(), *[pa.int64()] * 3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows)), *columns],
                                             [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, "text"), run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


class Bins:
    """Sequences being filled: finds the fullest one that still takes a piece."""

    def __init__(self, capacity: int):
        self.capacity, self.items, self.room = capacity, [], []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set when some sequence has room for exactly r more

    def put(self, items: list[int], used: int) -> None:
        self.items.append(items)
        self.room.append(self.capacity - used)
        self._list(len(self.items) - 1)

    def _list(self, b: int) -> None:
        self.by_room.setdefault(self.room[b], []).append(b)
        self.rooms |= 1 << self.room[b]

    def best_fit(self, item: int, size: int) -> None:
        fits = self.rooms >> size
        if not fits:
            self.put([item], size)
            return
        room = size + (fits & -fits).bit_length() - 1
        b = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        self.items[b].append(item)
        self.room[b] -= size
        self._list(b)


def fitness(bins: Bins) -> float:
    """Fewer sequences first; among equals, those that leave the room in one place."""
    return sum((1 - r / bins.capacity) ** 2 for r in bins.room) / len(bins.room) - len(bins.room)


def crossover(one: Bins, other: Bins, sizes: list[int], rng: random.Random) -> Bins:
    """``one`` with the best-filled half of ``other``'s sequences injected whole."""
    order = sorted(range(len(other.items)), key=lambda b: (other.room[b], rng.random()))
    injected = order[:max(1, len(order) // 2)]
    held = {i for b in injected for i in other.items[b]}
    child, displaced = Bins(one.capacity), []
    for b in injected:
        child.put(list(other.items[b]), one.capacity - other.room[b])
    for b, items in enumerate(one.items):
        if held.isdisjoint(items):
            child.put(list(items), one.capacity - one.room[b])
        else:
            displaced += [i for i in items if i not in held]
    for i in sorted(displaced, key=lambda i: -sizes[i]):
        child.best_fit(i, sizes[i])
    return child


def evolve(sizes: list[int], capacity: int, seed: int = 0, population: int = 6, generations: int = 30) -> list[list[int]]:
    """Pack ``sizes`` into as few sequences as the algorithm finds; item numbers by sequence."""
    least = -(-sum(sizes) // capacity)
    rng = random.Random(seed)

    def individual(shuffle: float) -> Bins:
        bins = Bins(capacity)
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + shuffle * rng.random())):
            bins.best_fit(i, sizes[i])
        return bins

    people = [individual(0)]
    if len(people[0].items) > least:
        people += [individual(0.1 * k) for k in range(1, population)]
        for _ in range(generations):
            people.sort(key=fitness, reverse=True)
            if len(people[0].items) <= least:
                break
            one, other = rng.sample(people[:max(2, population // 2)], 2)
            people[-1] = crossover(one, other, sizes, rng)
    return max(people, key=fitness).items


def pack(pieces: DataFrame, length: int = 4096, island: int = ISLAND) -> DataFrame:
    """Place every row of ``pieces`` (a column ``length``) in a sequence.

    Adds ``sequence_id`` and ``offset``; the rows of a sequence follow each other without
    gaps from offset 0. Columns of these names are replaced. Rows of length 0, if any, take
    no room. An empty table gives an empty one.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    left = checkpointed(pieces.select(*names))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema) \
        + ", sequence_id long, offset long, settled boolean"
    done, rest, round_no, stuck = [], left.count(), 0, False
    while rest or not done:
        islands = max(1, -(-rest // island))

        last, above = stuck or islands == 1, round_no << 56

        def settle(group: pd.DataFrame) -> pd.DataFrame:
            number = int(group["_island"].iloc[0])
            sizes = group["length"].astype("int64").tolist()
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            settled = np.ones(len(sizes), bool)
            for b, items in enumerate(evolve(sizes, length, seed=number)):
                at = 0
                for i in items:
                    sequence[i], offset[i] = above + (number << 24) + b, at
                    at += sizes[i]
                if at < ELITE * length and not last:
                    settled[items] = False
            return group.drop(columns="_island").assign(sequence_id=sequence, offset=offset, settled=settled)

        # Numbers, not values, deal the rows, so equal rows spread too; migrants meet others each round.
        dealt = left.withColumn("_island", F.pmod(F.xxhash64(F.lit(round_no), F.monotonically_increasing_id()), F.lit(islands)))
        placed = checkpointed(dealt.groupBy("_island").applyInPandas(settle, schema))
        done.append(placed.where("settled").drop("settled"))
        left = placed.where("not settled").select(*names)
        before, rest = rest, 0 if last else left.count()
        stuck = rest > 0.9 * before  # hardly anything fills a sequence: other company won't help
        round_no += 1
    return reduce(DataFrame.union, done)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
