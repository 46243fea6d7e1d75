"""Toxicity: a weighted finite-state grammar that scores clauses, not single words.

Five small transducers read a text's words as classes (insult, threat, target,
negation, reported speech, clause end). They are composed into one machine whose
output says in which role each hostile word stands: bare, aimed at somebody,
negated, or reported. The insult lexicon (words and word stems, since insults
inflect) and the weight of every role are learned from labelled texts; threats,
targets, negations and reporting verbs are short closed lists.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.common import map_arrow, text_slices

#: Closed word lists in English, German, French and Spanish.
THREATS = "kill hurt destroy beat burn shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir"
TARGETS = "you your yourself they them he she du dich euch ihr toi vous tu tes ellos vosotros ustedes"
NEGATIONS = "not never no isn't aren't don't nicht kein keine niemals pas jamais aucun nunca jamás ningún"
REPORTS = "said says called claimed wrote quoted sagte schrieb nannte dit écrit appelé dijo llamó escribió"

#: A word with its apostrophes, or a mark that ends a clause.
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
#: Roles that the composed machine gives to an insult (first four) or a threat.
ROLES = ("bare", "aimed", "negated", "reported",
         "threat", "aimed threat", "negated threat", "reported threat")
#: What the weight of each role is drawn to where the labelled texts say little.
ROLE_PRIOR = (1.5, 2.0, 0.5, 0.7, 1.0, 2.0, 0.3, 0.5)
#: Lengths of the word beginnings that can enter the lexicon as stems.
STEMS = (6, 5, 4)


def _countdown(opener: int, reach: int) -> dict[tuple[int, int], int]:
    """Transitions of a transducer that stays on for ``reach`` words after ``opener``."""
    step = {}
    for state, symbol in product(range(reach + 1), range(7)):
        step[state, symbol] = 0 if symbol == END else reach if symbol == opener else max(0, state - 1)
    return step


def compose(target_reach: int = 4, negation_reach: int = 3,
            report_reach: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """One machine from the target, negation and reported-speech transducers.

    Returns the tables next_state[state, symbol] and role[state, symbol]; the role
    is -1 where the symbol is neither an insult nor a threat. Negation outranks
    reported speech, which outranks a target.
    """
    parts = [(_countdown(TARGET, target_reach), target_reach + 1),
             (_countdown(NEGATION, negation_reach), negation_reach + 1),
             (_countdown(REPORT, report_reach), report_reach + 1)]
    states = list(product(*(range(n) for _, n in parts)))
    number = {s: i for i, s in enumerate(states)}
    following = np.zeros((len(states), 7), np.int32)
    role = np.full((len(states), 7), -1, np.int8)
    for state, symbol in product(states, range(7)):
        following[number[state], symbol] = number[
            tuple(step[s, symbol] for (step, _), s in zip(parts, state, strict=True))]
        if symbol in (INSULT, THREAT):
            target, negated, reported = state
            kind = 2 if negated else 3 if reported else 1 if target else 0
            role[number[state], symbol] = kind + 4 * (symbol == THREAT)
    return following, role


@dataclass(frozen=True)
class Grammar:
    """What scoring needs: weights of words and stems (``abcd*``), and of each role."""

    insults: dict[str, float]
    role_weights: tuple[float, ...]
    bias: float


class _Classes(dict):
    """Class of each word; words met for the first time are looked up by their stems."""

    def __init__(self, insults: dict[str, float]):
        super().__init__({".": END, "!": END, "?": END, ";": END, "\n": END})
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            self |= dict.fromkeys(words.split(), symbol)
        self.insults = insults
        self.fixed = dict(self)

    def weight(self, word: str) -> float:
        """Weight of the most specific entry that fits the word; 0 for none."""
        for entry in (word, *(word[:n] + "*" for n in STEMS if len(word) >= n)):
            if entry in self.insults:
                return self.insults[entry]
        return 0.0

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:  # bounded memory; the entries come back when met again
            self.clear()
            self.update(self.fixed)
        self[word] = symbol = INSULT if self.weight(word) > 0 else OTHER
        return symbol


class Scorer:
    """Runs the composed machine over texts."""

    def __init__(self, insults: dict[str, float]):
        self.classes = _Classes(insults)
        following, role = compose()
        self.following, self.role = following.tolist(), role.tolist()

    def roles(self, text: str | None) -> np.ndarray:
        """Summed weight of the hostile words in each role, dampened by a logarithm."""
        sums = np.zeros(len(ROLES))
        if not text:
            return sums
        words = TOKEN.findall(text.lower())
        symbols = list(map(self.classes.__getitem__, words))
        if INSULT not in symbols and THREAT not in symbols:
            return sums
        state = 0
        for word, symbol in zip(words, symbols, strict=True):
            if symbol or state:
                role = self.role[state][symbol]
                if role >= 0:
                    sums[role] += self.classes.weight(word) if symbol == INSULT else 1.0
                state = self.following[state][symbol]
        return np.log1p(sums)


def sample_labels(labels: DataFrame, most: int = 20_000, key: str = "doc_id") -> DataFrame:
    """At most ``most`` rows of a label table, chosen by a hash of their ids."""
    return labels.where(F.col("toxic").isNotNull()).orderBy(F.xxhash64(key), key).limit(most)


def learn_grammar(labelled: DataFrame, rounds: int = 25) -> Grammar:
    """Learn the insult lexicon and role weights from columns ``text`` and ``toxic``.

    Meant for a bounded set of rows, such as the texts of ``sample_labels``. A word or
    stem enters the lexicon when its document counts under the two labels differ by more
    than chance allows among all words seen (a likelihood-ratio test against the number
    of words). Rows without a label are ignored. Without toxic rows the grammar scores
    all texts alike, and low.
    """
    chosen = (labelled.where("toxic is not null")
              .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
              .persist())
    try:
        totals = chosen.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
        n, toxic = totals["n"], totals["t"]
        if not toxic or toxic == n:
            return Grammar({}, (0.0,) * len(ROLES), -4.0 if not toxic else 4.0)
        word = F.col("word")
        counts = (chosen.select("toxic", F.explode(F.array_distinct(
                     F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+(?:'[\p{L}]+)?)"), F.lit(1)))).alias("word"))
                  .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).persist())
        stems = (chosen.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(
                    F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]{4,})"), F.lit(1)),
                    lambda w: F.array(*(F.substring(w, 1, n) for n in STEMS)))))).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
                 .withColumn("word", F.concat("word", F.lit("*"))))
        share, vocabulary = toxic / n, counts.count()
        seen, hostile = F.col("n"), F.col("t")
        gain = 2 * (hostile * F.log(hostile / (seen * share))
                    + F.when(seen > hostile, (seen - hostile) * F.log((seen - hostile) / (seen * (1 - share)))).otherwise(0))
        telling = counts.union(stems).where(
            (hostile > 2) & (hostile > 4 * share * seen) & (gain > 2 * math.log(vocabulary) + 2)).collect()
        insults = {r["word"]: (r["t"] + 0.5, r["n"] + 1.0) for r in sorted(telling)}
        # A seen word below a telling stem gets a weight of its own, drawn to the stem's.
        under = F.lit(False)
        for n_chars in STEMS:
            under |= F.substring("word", 1, n_chars).isin([w[:-1] for w in insults if len(w) == n_chars + 1 and w[-1] == "*"])
        for r in counts.where(under & (seen > 1)).collect():
            stem = next(r["word"][:k] + "*" for k in STEMS if r["word"][:k] + "*" in insults)
            above = insults[stem][0] / insults[stem][1]
            insults[r["word"]] = (r["t"] + 2 * above, r["n"] + 2.0)
        counts.unpersist()
        insults = {w: math.log(t / (m - t) * (1 - share) / share) for w, (t, m) in insults.items()}
        insults = {w: v if v > 1.5 else 0.0 for w, v in insults.items()}

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(insults)
            for batch in text_slices(batches):
                rows = [scorer.roles(t).tolist() for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "x": pa.array(rows, pa.list_(pa.float64()))})

        rows = map_arrow(chosen, features, "toxic int, x array<double>").groupBy("x").agg(
            F.count("*").alias("n"), F.sum("toxic").alias("t")).collect()
        x = np.array([r["x"] for r in rows])
        weights, bias = _fit(x, np.array([r["n"] for r in rows], float), np.array([r["t"] for r in rows], float), rounds)
        return Grammar(insults, tuple(weights), bias)
    finally:
        chosen.unpersist()


def _fit(x: np.ndarray, n: np.ndarray, hits: np.ndarray, rounds: int) -> tuple[list[float], float]:
    """Ridge logistic regression by Newton steps, on rows counted ``n`` times."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    prior = np.array([*ROLE_PRIOR, -3.0])
    w = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (hits - n * p) - ridge @ (w - prior)
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return [float(v) for v in w[:-1]], float(w[-1])


def _probabilities(scorer: Scorer, grammar: Grammar, texts: list[str | None]) -> np.ndarray:
    x = np.array([scorer.roles(t) for t in texts]).reshape(-1, len(ROLES))
    return 1 / (1 + np.exp(-np.clip(x @ np.array(grammar.role_weights) + grammar.bias, -30, 30)))


def score_toxicity(docs: DataFrame, grammar: Grammar, key: str = "doc_id") -> DataFrame:
    """Probability that each text is toxic: columns ``key`` and ``score``.

    Every row gets a score from its whole text; null and empty texts get that of a
    text without hostile words. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(grammar.insults)
        for batch in text_slices(batches):
            scores = _probabilities(scorer, grammar, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores)], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, "text"), run, f"`{key}` {kind}, score double")


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.3) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(grammar.insults)
        for batch in text_slices(batches):
            scores = _probabilities(scorer, grammar, batch.column("text").to_pylist())
            yield batch.filter(pa.array(scores < threshold))

    return map_arrow(docs, run, docs.schema)
