"""URL filters: rules kept as a sorted array of 64-bit digests in a memory-mapped file.

A rule is a host and the start of a path, such as ``example.org/fr/``; it fits its host
and all subdomains. The rule list is written once to one file: the sorted digests, then
the rules' full strings. Spark ships that file to every executor, whose tasks map it
into memory and share its pages. A URL is judged by probing the digests of every host
suffix with every path start that some rule has, a whole batch at a time by binary
search; a digest that hits is confirmed against the stored string.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from trendloom.llm.common import map_arrow

#: Rules that one array may hold; every executor keeps one copy of it on disk.
MOST_RULES = 5_000_000

ALLOW, BLOCK = "allow", "block"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


class DigestArray:
    """Rules as sorted digests, with the full strings beside them to rule out collisions."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.size, n_lengths = (int(x) for x in np.frombuffer(f.read(16), np.int64))
            self.path_lengths = np.frombuffer(f.read(8 * n_lengths), np.int64).tolist()
        at = 16 + 8 * n_lengths

        def column(kind, n):
            nonlocal at
            start, at = at, at + np.dtype(kind).itemsize * n
            return np.memmap(path, kind, "r", start, (n,)) if n else np.zeros(0, kind)

        self.digests = column(np.uint64, self.size)
        self.ends = column(np.int64, self.size + 1)
        self.blocks = column(np.uint8, self.size)
        self.strings = column(np.uint8, int(self.ends[-1]))

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        """Write ``(rule, verdict)`` pairs; of a rule given twice, a block wins."""
        wanted: dict[str, bool] = {}
        for rule, verdict in rules:
            if verdict not in (ALLOW, BLOCK) or "/" not in rule:
                raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
            wanted[rule] = wanted.get(rule, False) or verdict == BLOCK
        if len(wanted) > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules; filter the pages by one part of the list after another")
        rows = sorted((xxhash.xxh64_intdigest(r.encode()), r.encode(), b) for r, b in wanted.items())
        lengths = sorted({len(r) - r.index("/") for r in wanted}, reverse=True)
        with open(path, "wb") as f:
            f.write(np.array([len(rows), len(lengths), *lengths], np.int64).tobytes())
            f.write(np.array([d for d, _, _ in rows], np.uint64).tobytes())
            f.write(np.cumsum([0, *(len(r) for _, r, _ in rows)]).astype(np.int64).tobytes())
            f.write(np.array([b for *_, b in rows], np.uint8).tobytes())
            f.write(b"".join(r for _, r, _ in rows))

    def probe(self, keys: list[str]) -> list[int]:
        """Row of each key in the array, or -1."""
        raw = [k.encode() for k in keys]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, raw), np.uint64, len(raw))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(raw), -1)
        for i in np.flatnonzero((at < self.size) & (self.digests[np.minimum(at, self.size - 1)] == wanted)) if self.size else ():
            row = int(at[i])
            while row < self.size and self.digests[row] == wanted[i]:  # equal digests lie side by side
                if self.strings[self.ends[row]:self.ends[row + 1]].tobytes() == raw[i]:
                    found[i] = row
                    break
                row += 1
        return found.tolist()

    def judge(self, pages: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule of each (host, path), and its verdict."""
        keys, owners = [], []
        for i, (host, path) in enumerate(pages):
            labels = host.split(".") if host else []
            for n in self.path_lengths:
                if n <= len(path):
                    for k in range(len(labels)):
                        keys.append(".".join(labels[k:]) + path[:n])
                        owners.append(i)
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(pages)
        for key, owner, row in zip(keys, owners, self.probe(keys), strict=True):
            if row >= 0 and len(key) > len(best[owner][0] or ""):
                best[owner] = key, BLOCK if self.blocks[row] else ALLOW
        return best


def filter_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[tuple[str, str]],
                default: str = ALLOW, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: columns ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds at most ``MOST_RULES`` pairs of a rule and ``allow`` or ``block``; the
    longest rule that fits decides, and ``default`` where none does. Null URLs and those
    without ``://`` have an empty host and path, and so the default verdict. Repeated rows
    are judged alike. Other columns are not read.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    local = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    DigestArray.write(rules, local)
    spark.sparkContext.addFile(local)  # Spark copies it to each executor, also to later ones

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = DigestArray(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch.column(url).to_pylist()]
            judged = table.judge(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                 pa.array([r for r, _ in judged], pa.string()), pa.array([v or default for _, v in judged], pa.string())],
                [key, "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    return map_arrow(pages.select(key, url), run, f"`{key}` {kind}, host string, path string, rule string, verdict string")
