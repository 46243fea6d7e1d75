"""Secret scans: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to secret names, access keys and long hex strings. The
linear-chain field tags every word of a text as begin, inside or outside of a secret from its
shape, the words beside it and what the file looks like, and is decoded by Viterbi. It learns
from a bounded sample of texts in which the patterns mark the secrets. Most words score so
clearly as outside that no neighbour could change it; the search runs between them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, text_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "field")

BEGIN, INSIDE, OUTSIDE = range(3)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NAMES = re.compile(r"pass|secret|token|key|cred|auth", re.I)
_UNSPOKEN = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}", re.I)
_FILES, _SHAPES = ("settings", "code", "prose"), ("digits", "hex", "mixed", "plain")
#: Different words whose features a task remembers, and words of one example to learn from.
WORDS_KEPT, EXAMPLE = 200_000, 8

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every pattern match, in order; kinds as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def word_kind(word: str) -> tuple:
    """All that the field can tell of a word by itself; few kinds cover most words."""
    core = word.strip("\"'.,;:()[]{}<>!?")
    shape, marks, odd = "plain", "", False
    if not core.isalpha():
        lower, upper, digits = (sum(map(f, core)) for f in (str.islower, str.isupper, str.isdigit))
        hexed = digits and re.fullmatch("[0-9a-fA-F]+", core)
        shape = "digits" if not lower + upper else "hex" if hexed else "mixed" if lower and upper and digits > 1 else "plain"
        marks = "".join(sorted({c for c in core if not c.isalnum()}))[:3]
        odd = (len(core) - lower - upper - digits) * 4 > len(core)
    return (shape, min(len(core) // 8, 5), marks, odd, len(set(core)) * 2 > len(core), bool(_NAMES.search(word)),
            "=" in word or ":" in word, bool(_UNSPOKEN.search(core)), "=" in word or word[-1] == ":", word[0].isalnum())


def word_features(kind: tuple) -> list[str]:
    """Features of a word of that kind."""
    shape, length, marks, odd, distinct, name, own, unspoken, *_ = kind
    return ["bias", f"length={length}", f"{shape}/{length}", f"marks={marks}", f"odd={odd}", f"distinct={distinct}",
            f"name={name}", f"own={own}", f"unspoken={unspoken}"]


def place_features(named: bool, given: bool, after: bool, file: str, shape: str) -> list[str]:
    """What it knows from the place: a secret's name in the two words before, a sign of assignment, the word after."""
    return [f"named={named}", f"given={given}", f"named={named}/given={given}", f"after={after}", f"file={file}/{shape}"]


def file_kind(text: str) -> str:
    """Settings, code or prose, by how often marks of either occur."""
    lines = text.count("\n") + 1
    return "settings" if text.count("=") > lines / 2 else "code" if text.count("{") + text.count(";") > lines / 4 else "prose"


class _Words(dict):
    """Number of the kind of each word seen; ``rows`` has a kind's scores, its flags for the words beside it, and its shape."""

    def __init__(self, score):
        self.score, self.kinds, self.rows = score, {}, np.zeros((1024, 7))

    def __missing__(self, word: str) -> int:
        kind = word_kind(word)
        number = self.kinds.setdefault(kind, len(self.kinds))
        if number == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        if number + 1 == len(self.kinds):
            self.rows[number] = [*self.score(word_features(kind)), kind[5], *kind[8:], _SHAPES.index(kind[0])]
        self[word] = number
        return number


def _beside(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: a name in the two before it, a sign of assignment right before, a letter or digit right after."""
    names, signs, starts = np.pad(flags[:, :3].astype(np.int64), ((2, 1), (0, 0))).T
    return names[:-3] | names[1:-2], signs[1:-2], starts[3:]


class Field:
    """Weights of the conditional random field, and its Viterbi decoder."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.names, self.emit, self.move = names, emit, move
        self.places = np.array([[[[[self.score(place_features(bool(n), bool(g), bool(a), file, shape)) for shape in _SHAPES]
                                   for file in _FILES] for a in (0, 1)] for g in (0, 1)] for n in (0, 1)])
        self.words = _Words(self.score)
        # What tags beside a word can at most add to it being part of a secret, if the next is not
        # inside of the same one; and if it is, and would have to begin one instead.
        part, free = (BEGIN, INSIDE), (BEGIN, OUTSIDE)
        self.pull = max(move[p, x] + move[x, n] - move[p, OUTSIDE] - move[OUTSIDE, n] for p in range(3) for x in part for n in free)
        self.tie = max(0, *(move[INSIDE] - move[BEGIN])) + max(
            move[p, x] + move[x, INSIDE] - move[p, OUTSIDE] - move[OUTSIDE, BEGIN] for p in range(3) for x in part)
        self.last = max(move[p, x] - move[p, OUTSIDE] for p in range(3) for x in part)

    def score(self, known: list[str]) -> np.ndarray:
        return self.emit[[self.names[n] for n in known if n in self.names]].sum(axis=0)

    def tag(self, words: list[str], file: str) -> np.ndarray:
        """Best tag of every word of a text."""
        tags = np.full(len(words), OUTSIDE)
        if not words:
            return tags
        if len(self.words) > WORDS_KEPT:
            self.words = _Words(self.score)
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        rows = self.words.rows[numbers]
        scores = rows[:, :3] + self.places[*_beside(rows[:, 3:]), _FILES.index(file), rows[:, 6].astype(np.int64)]
        # Ties of the next word, if it were inside of a secret that this one begins.
        ahead = np.append(self.tie + scores[1:, INSIDE] - scores[1:, BEGIN], self.last)
        open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) <= np.maximum(ahead, max(self.pull, self.last)))
        for run in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1) if len(open_words) else ():
            tags[run] = self.decode(scores[run], run[-1] + 1 == len(words))
        return tags

    def decode(self, scores: np.ndarray, ends: bool = True) -> list[int]:
        """Best tags of a run after an outside word, or after none; another one follows unless the text ends."""
        best, back = scores[0] + self.move[OUTSIDE], []
        for row in scores[1:]:
            paths = best[:, None] + self.move
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int((best if ends else best + self.move[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def fit(examples: list[tuple[list[list[str]], list[int], int]], rounds: int = 150, rate: float = 0.3, ridge: float = 1e-5) -> Field:
    """Maximise the conditional likelihood of tagged stretches (features, tags, count) by gradient steps."""
    names = {n: i for i, n in enumerate(sorted({n for rows, *_ in examples for row in rows for n in row}))}
    longest, width = max(len(tags) for _, tags, _ in examples), len(examples[0][0][0])
    share = np.array([n for *_, n in examples], np.float64)
    share /= share.sum()
    # Short stretches are filled up with words that count nothing: feature -1 and tag -1.
    known = np.full((len(examples), longest, width), len(names))
    marks = np.full((len(examples), longest), -1)
    for i, (rows, tags, _) in enumerate(examples):
        known[i, :len(rows)] = [[names[n] for n in row] for row in rows]
        marks[i, :len(tags)] = tags
    # Many words have the same features, so these are added up once for all of them.
    known, same = np.unique(known.reshape(-1, width), axis=0, return_inverse=True)
    same = same.reshape(marks.shape)
    real, truth = marks >= 0, np.eye(4)[marks][..., :3]
    emit, move = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    move[OUTSIDE, INSIDE] = -20.0
    emit_sum, move_sum = np.full_like(emit, 1e-12), np.full_like(move, 1e-12)
    start = np.eye(3)[np.full(len(examples), OUTSIDE)]
    moved = np.einsum("s,slp,slt->pt", share, np.concatenate([start[:, None], truth[:, :-1]], axis=1), truth)
    for _ in range(rounds):
        scores = emit[known].sum(axis=1)[same]
        ahead = [scores[:, 0] + move[OUTSIDE]]
        for i in range(1, longest):
            after = np.logaddexp.reduce(ahead[-1][:, :, None] + move, axis=1) + scores[:, i]
            ahead.append(np.where(real[:, i, None], after, ahead[-1]))
        norm = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
        behind, chance, expected = np.zeros((len(examples), 3)), np.zeros_like(scores), np.zeros((3, 3))
        for i in range(longest - 1, -1, -1):
            chance[:, i] = np.exp(ahead[i] + behind - norm) * real[:, i, None]
            onward = (scores[:, i] + behind)[:, None, :] + move
            if i:
                expected += (np.exp(ahead[i - 1][:, :, None] + onward - norm[:, :, None]) * (real[:, i] * share)[:, None, None]).sum(axis=0)
                behind = np.where(real[:, i, None], np.logaddexp.reduce(onward, axis=2), behind)
        expected[OUTSIDE] += share @ chance[:, 0]
        wrong = (truth - chance) * share[:, None, None]
        slope = np.stack([np.bincount(known.ravel(), np.repeat(np.bincount(same.ravel(), wrong[..., t].ravel()), width), len(names) + 1)
                          for t in range(3)], axis=1)
        emit_slope, move_slope = slope - ridge * emit, moved - expected
        emit_slope[-1] = 0
        emit_sum += emit_slope**2
        move_sum += move_slope**2
        emit = emit + rate * emit_slope / np.sqrt(emit_sum)
        move = move + rate * move_slope / np.sqrt(move_sum)
        move[OUTSIDE, INSIDE] = -20.0
    return Field(names, emit[:-1], move)


def _examples(text: str) -> Iterator[tuple[list[list[str]], list[int], int]]:
    """Stretches of a text with the patterns as tags: all that hold a secret, and one that stands for all others."""
    found = [(m.start(), m.end(), m[0]) for m in WORD.finditer(text)]
    spans, file, tags, at = pattern_spans(text), file_kind(text), [], 0
    before = None
    for start, end, _ in found:
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        mark = spans[at] if at < len(spans) and spans[at][0] < end else None
        tags.append(OUTSIDE if mark is None else INSIDE if mark == before else BEGIN)
        before = mark
    cuts = [i for i in range(len(found)) if i % EXAMPLE == 0 and tags[i] != INSIDE] + [len(found)]
    plain = [i for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if set(tags[a:b]) == {OUTSIDE}]
    chosen = plain[zlib.crc32(text.encode()) % len(plain)] if plain else None
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if i == chosen or set(tags[a:b]) != {OUTSIDE}:
            rows = []
            for j in range(a, b):
                kind = word_kind(found[j][2])
                last = found[j - 1][2] if j else " "
                rows.append(word_features(kind) + place_features(any(_NAMES.search(w) for *_, w in found[max(0, j - 2):j]), "=" in last or last[-1] == ":",
                                                   j + 1 < len(found) and found[j + 1][2][0].isalnum(), file, kind[0]))
            yield rows, tags[a:b], len(plain) if i == chosen else 1


def learn_field(docs: DataFrame, sample: int = 5_000, most: int = 3_000, key: str = "doc_id") -> Field | None:
    """Fit the field on ``sample`` texts chosen by a hash of their ids, with the patterns as tags.

    Of each text it sees the stretches with secrets, and one that stands for those without; at most ``most`` of
    either are used, chosen by a hash. None if the sample has no secret to learn from.
    """
    ids = docs.select(F.col(key).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(sample).distinct()
    chosen = docs.select(key, "text").join(F.broadcast(ids), F.col(key) == F.col("_id")).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [e for text in batch.column("text").to_pylist() for e in _examples(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array([r for r, *_ in found], pa.list_(pa.list_(pa.string()))),
                                              pa.array([t for _, t, _ in found], pa.list_(pa.int32())),
                                              pa.array([n for *_, n in found], pa.int32())], ["rows", "tags", "n"])

    found = map_arrow(chosen, run, "rows array<array<string>>, tags array<int>, n int").withColumn("secret", F.exists("tags", lambda t: t != OUTSIDE))
    order = [F.xxhash64("rows", "tags"), F.col("rows"), F.col("tags"), F.col("n")]
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("secret").orderBy(*order))).where(F.col("place") <= most)
    examples = found.orderBy("secret", "place").collect()
    return fit([(r["rows"], r["tags"], r["n"]) for r in examples]) if any(r["secret"] for r in examples) else None


def scan_secrets(docs: DataFrame, field: Field | None, key: str = "doc_id") -> DataFrame:
    """Secrets in every text: ``key`` and ``spans``, an array of kind, start and end.

    Offsets count characters, ends are exclusive, and spans are sorted by start. Spans of
    the field (kind ``field``) are those that overlap no pattern match. Null texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in text_slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans, tagged = pattern_spans(text), []
                tags = field.tag(WORD.findall(text), file_kind(text)) if field else np.zeros(0)
                if (tags != OUTSIDE).any():
                    for word, tag in zip(WORD.finditer(text), tags.tolist(), strict=True):
                        if tag == INSIDE:
                            tagged[-1] = (tagged[-1][0], 3, word.end())
                        elif tag == BEGIN:
                            tagged.append((word.start(), 3, word.end()))
                new = [t for t in tagged if not any(s[0] < t[2] and t[0] < s[2] for s in spans)]
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans + new)])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, kind)], [key, "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, "text"), run, f"`{key}` {kind}, spans array<struct<kind:string,start:long,end:long>>")
