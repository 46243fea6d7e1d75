"""Find and mend structural faults of conversations: which turns to keep, recast, drop or add.

A sound conversation may open with a system turn; then user and assistant take turns, the
user first and the assistant last. The cheapest edits towards that are found by dynamic
programming over the turns. All candidate audits (the initials of the edits so far) share
their beginnings: each edit is a node linked to the one before it, with ancestors at
distances 1, 2, 4, ... and a rolling hash of all letters up to it. Audits of equal cost are
compared by a search for their longest common beginning, in logarithmic time; where equal
hashes hide different letters, the letters decide.

Long conversations are cut into stretches of ``STRETCH`` turns. Each is solved for every
state in which it can begin, and the results are joined, so no task holds all turns of a
conversation. Only its audit, one letter for each edit, is one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow
from trendloom.operators.sequence import rank_within_groups

#: Turns that are solved together.
STRETCH = 10_000
#: Price of each edit by its initial: keep, change the role, delete, insert an empty turn.
PRICE = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Added for an unfinished turn that stays.
UNFINISHED = 3
#: Which initial of a role may follow which; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"


class Audits:
    """Edit sequences that share their beginnings; node 0 is the empty one."""

    MODULUS, BASE = (1 << 61) - 1, 1_000_003

    def __init__(self):
        self.letter, self.length, self.hash, self.ancestors = [""], [0], [0], [()]

    def add(self, node: int, letter: str) -> int:
        """The sequence of ``node`` followed by ``letter``."""
        above, far = [node] if node else [], node
        while far and len(self.ancestors[far]) >= len(above):
            far = self.ancestors[far][len(above) - 1]
            above.append(far)
        self.letter.append(letter)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * self.BASE + ord(letter)) % self.MODULUS)
        self.ancestors.append(tuple(above))
        return len(self.letter) - 1

    def spell(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.ancestors[node][0] if self.ancestors[node] else 0
        return "".join(reversed(letters))

    def _cut(self, node: int, length: int) -> int:
        """The first ``length`` letters of a sequence."""
        if not length:
            return 0
        while extra := self.length[node] - length:
            node = self.ancestors[node][extra.bit_length() - 1]
        return node

    def less(self, one: int, other: int) -> bool:
        """Whether ``one`` comes before ``other`` in ASCII order."""
        length = min(self.length[one], self.length[other])
        a, b = self._cut(one, length), self._cut(other, length)
        if self.hash[a] == self.hash[b]:
            same, before = a == b, self.length[one] < self.length[other]
        else:
            for level in range(length.bit_length(), -1, -1):
                if level < len(self.ancestors[a]) and self.hash[self.ancestors[a][level]] != self.hash[self.ancestors[b][level]]:
                    a, b = self.ancestors[a][level], self.ancestors[b][level]
            same, before = self._cut(a, self.length[a] - 1) == self._cut(b, self.length[b] - 1), self.letter[a] < self.letter[b]
        # Equal beginnings are one node, unless different letters have met in one hash.
        return before if same else self.spell(one) < self.spell(other)


@cache
def _moves(role: str, mark: str, state: str) -> tuple[tuple[str, str, int], ...]:
    """What can be done with a turn: (edit, state behind it, price)."""
    moves = [("D", state, PRICE["D"])]
    if mark != "-":
        more = UNFINISHED if mark == "t" else 0
        if role in FOLLOWS[state]:
            moves.append(("K", role, PRICE["K"] + more))
        moves += [("R", to, PRICE["R"] + more) for to in FOLLOWS[state] if to in ROLES]
    return tuple(moves)


def cheapest_audits(roles: str, marks: str, start: str) -> dict[str, tuple[int, str]]:
    """Price and audit of the cheapest edits from state ``start``, by the state they end in.

    ``roles`` has the initial of each turn's role, ``marks`` a ``-`` for turns that must go,
    ``t`` for unfinished ones and ``.`` for the rest. Of equally cheap audits the first in
    ASCII order is taken. No such audit is the beginning of another, as only insertions
    could follow and they cost; so the choice holds whatever comes later.
    """
    audits = Audits()

    def offer(best: dict, state: str, price: int, node: int, letter: str) -> bool:
        if state in best:
            if price > best[state][0]:
                return False
            made = audits.add(node, letter)
            if price == best[state][0] and not audits.less(made, best[state][1]):
                return False
        else:
            made = audits.add(node, letter)
        best[state] = (price, made)
        return True

    def insert(best: dict) -> dict:
        queue = list(best)
        while queue:
            state = queue.pop()
            price, node = best[state]
            queue += [to for to in FOLLOWS[state] if to in ROLES and offer(best, to, price + PRICE["I"], node, "I")]
        return best

    best = insert({start: (0, 0)})
    for role, mark in zip(roles, marks, strict=True):
        after: dict[str, tuple[int, int]] = {}
        for state, (price, node) in best.items():
            for edit, to, more in _moves(role, mark, state):
                offer(after, to, price + more, node, edit)
        best = insert(after)
    return {state: (price, audits.spell(node)) for state, (price, node) in best.items()}


def _join(one: dict, other: dict) -> dict:
    """Audits of two stretches in a row: {(start, end): (price, audit)}."""
    joined: dict[tuple[str, str], tuple[int, str]] = {}
    for (start, middle), (price, audit) in one.items():
        for (begin, end), (more, rest) in other.items():
            if begin == middle:
                found = (price + more, audit + rest)
                joined[start, end] = min(found, joined.get((start, end), found))
    return joined


def _turns(rows: DataFrame) -> DataFrame:
    """Turns in the columns that all steps share; null roles and texts read as one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text).

    Turns are taken by number, null first; those of one number by role, then in an order
    that their texts fix. Returns ``conv_id``, ``gaps`` (numbers missing between the first
    and the last turn), ``blank``, ``duplicate`` (role and text seen earlier), ``truncated``
    (no ``.!?`` at the end), ``illegal`` (neighbours whose roles cannot follow each other),
    ``cost`` and ``audit``. Each turn counts for its first fault only. Null is a
    conversation like any other; an empty table gives an empty one. Further columns of
    ``rows`` are left out.
    """
    initial = F.substring("role", 1, 1)
    compact = _turns(rows).select("conv", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                                  F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(FINISHED).alias("finished"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    seen = rank_within_groups(compact, ["conv", "digest"], order[:1], "copy", "long")
    placed = rank_within_groups(seen, ["conv"], [*order, F.col("copy")], "place", "long")
    mark = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(~F.col("finished"), "t").otherwise(".")
    letters = F.array_sort(F.collect_list(F.struct("place", "initial", mark.alias("mark"))))
    stretches = placed.groupBy("conv", F.expr(f"(place - 1) div {STRETCH}").alias("stretch")).agg(letters.alias("turns")).select(
        "conv", "stretch", F.array_join("turns.initial", "").alias("roles"), F.array_join("turns.mark", "").alias("marks"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            rows = batch.to_pydict()
            solved = []
            for stretch, roles, marks in zip(rows["stretch"], rows["roles"], rows["marks"], strict=True):
                case = (stretch == 0, roles, marks)
                if case not in known:
                    if len(known) > 10_000:
                        known.clear()
                    marks = marks.replace("b", "-").replace("d", "-")
                    known[case] = [{"start": start, "end": end, "price": price, "audit": audit}
                                   for start in ([""] if stretch == 0 else FOLLOWS)
                                   for end, (price, audit) in cheapest_audits(roles, marks, start).items()]
                solved.append(known[case])
            cells = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("price", pa.int64()), ("audit", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(solved, cells)], [*batch.schema.names, "cells"])

    kind = stretches.schema["conv"].dataType.simpleString()
    solved = map_arrow(stretches, solve, f"conv {kind}, stretch long, roles string, marks string, "
                                         "cells array<struct<start:string,end:string,price:long,audit:string>>")

    @F.pandas_udf("cost long, audit string")
    def joined(stretches: pd.Series) -> pd.DataFrame:
        found = []
        for cells in stretches:
            parts = [{(c["start"], c["end"]): (c["price"], c["audit"]) for c in part["cells"]} for part in cells]
            while len(parts) > 1:  # neighbours first, so that each letter is copied a few times only
                parts = [reduce(_join, parts[i:i + 2]) for i in range(0, len(parts), 2)]
            found.append(min(parts[0]["", end] for end in SOUND_ENDS if ("", end) in parts[0]))
        return pd.DataFrame(found, columns=["cost", "audit"])

    def number(mark: str):
        return F.sum(F.length("marks") - F.length(F.replace("marks", F.lit(mark), F.lit("")))).cast("long")

    edges = F.array_sort(F.collect_list(F.struct("stretch", F.substring("roles", 1, 1).alias("first"), F.substring("roles", -1, 1).alias("last"))))
    legal = ("su", "ua", "au")
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring("roles", i, F.lit(2)))
    inside = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*legal)))
    between = F.size(F.filter(F.transform("edges", lambda e, i: F.concat(F.when(i > 0, F.col("edges")[i - 1]["last"]), e["first"])),
                              lambda p: ~p.isin(*legal)))
    repairs = solved.groupBy("conv").agg(
        number("b").alias("blank"), number("d").alias("duplicate"), number("t").alias("truncated"), F.sum(inside).alias("illegal"),
        edges.alias("edges"), F.array_sort(F.collect_list(F.struct("stretch", "cells"))).alias("stretches"))
    numbers = compact.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return (repairs.withColumn("repair", joined("stretches")).join(numbers, "conv")
            .select("conv.conv_id", "gaps", "blank", "duplicate", "truncated",
                    (F.col("illegal") + between).cast("long").alias("illegal"), "repair.cost", "repair.audit"))


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended turns of every conversation: ``conv_id``, ``place`` (from 0), ``role``, ``text``, ``edit``.

    ``audits`` comes from ``audit_conversations(rows)``. All turns of a conversation are in
    one partition, in order: a task reads its audit first, then streams through its turns
    and holds none of them.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(F.struct("conv_id").alias("conv"), "audit")
    ordered = (turns.unionByName(heads, allowMissingColumns=True).repartition("conv").sortWithinPartitions(
        "conv", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, ""
        for batch in batches:
            owners, made = [], []

            def put(row: int, role: str, text: str, edit: str) -> None:
                nonlocal place, state
                owners.append(row)
                made.append((place, role, text, edit))
                place, state = place + 1, role[:1]

            def other() -> str:
                return ROLES["a" if state == "u" else "u"]

            rows = batch.select(["audit", "role", "text"]).to_pydict()
            for row, (head, role, text) in enumerate(zip(rows["audit"], rows["role"], rows["text"], strict=True)):
                if head is not None:
                    audit, at, place, state = head, 0, 0, ""
                else:
                    if audit[at] == "K":
                        put(row, role, text, "K")
                    elif audit[at] == "R":
                        put(row, other(), text, "R")
                    at += 1
                while at < len(audit) and audit[at] == "I":
                    put(row, other(), "", "I")
                    at += 1
            columns = zip(*made, strict=True) if made else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(owners, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 3), strict=True)]],
                ["conv_id", "place", "role", "text", "edit"])

    return map_arrow(ordered.select("conv.conv_id", "audit", "role", "text"), mend,
                     f"conv_id {kind}, place long, role string, text string, edit string")
