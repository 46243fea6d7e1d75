"""The corpus operators on small made-up tables, with odd rows, against plain Python."""

import itertools
import random
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendloom.llm import decontamination, near_dedup, packing, quality_model, secrets, substring_dedup, toxicity
from trendloom.llm.decontamination import find_passages, remove_passages
from trendloom.llm.line_dedup import drop_repeated_runs
from trendloom.llm.quality_model import judge_language
from trendloom.llm.quality_rules import judge_quality
from trendloom.llm.secrets import learn_field, scan_secrets
from trendloom.llm.url_filter import filter_urls
from trendloom.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, score double, anchor string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, shared passages, null, empty and blank texts, one very long text."""
    base, passage = words(1, 120), words(2, 60)
    near = base.split()
    near[3] = "changed"
    texts = [base, base, " ".join(near), f"{words(3, 20)}\n{passage}\n{words(4, 30)}", f"{words(5, 9)}\n{passage}\n{words(6, 12)}",
             None, "", " \n\t ", "two words", "x " * 90, words(7, 40_000), f"{passage} {words(8, 5)}"]
    rows = [(i, t, "en" if i % 2 else None, 0.5, "own column") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, words(9, 50), "en", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("shard", [300, 0])  # 0: every contested anchor is cut into windows
def test_substring_dedup(docs, empty, monkeypatch, shard):
    monkeypatch.setattr(substring_dedup, "SHARD", shard)
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = {}
    for doc, w in rows:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected[doc] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()} == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_dedup(docs, empty):
    got = {r.id: (r.component, r.kept) for r in near_dedup.near_copies(docs).collect()}
    assert got[0] == (0, True) and got[1] == (0, False) and got[2] == (0, False)
    assert all(got[i] == (i, True) for i in range(3, 12))
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert near_dedup.near_copies(empty).count() == 0


def test_components_join_chains(spark):
    links = spark.createDataFrame([(1, 4), (4, 3), (3, 5), (5, 2)], "a long, b long")
    assert sorted(map(tuple, near_dedup.components(links).collect())) == [(n, 1) for n in range(1, 6)]


def test_components_need_tasks_only_for_many_links(spark, monkeypatch):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(n, n + 2) for n in range(50, 70)], "a long, b long").repartition(8)
    expected = [(n, 0) for n in range(41)] + [(n, 50 + n % 2) for n in range(50, 72)]
    found = near_dedup.components(links)
    assert sorted(map(tuple, found.collect())) == expected and found.rdd.getNumPartitions() == 1
    monkeypatch.setattr(near_dedup, "TASK_LINKS", 10)
    assert sorted(map(tuple, near_dedup.components(links).collect())) == expected


def test_near_dedup_finds_copies_from_four_fifths_on(spark):
    # One changed word of 50 changes 5 of 46 shingles: 41 of 51 are shared, 0.804.
    base = words(20, 50).split()
    near = [*base[:25], "changed", *base[26:]]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near))], "doc_id long, text string")
    assert near_dedup.drop_near_copies(rows).count() == 1
    assert near_dedup.drop_near_copies(rows, threshold=0.85).count() == 2
    assert all((1 - t**near_dedup.ROWS) ** near_dedup.band_count(t) < 1e-6 for t in (0.7, 0.8, 0.85, 0.9))


def test_line_dedup_keeps_the_first_copy(docs, empty):
    left = {r.doc_id: r.text for r in drop_repeated_runs(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert 1 not in left and left[0] == before[0] and left[3] == before[3]
    assert left[4].split("\n") == [before[4].split("\n")[0], before[4].split("\n")[2]]
    assert left[5] is None and left[6] == "" and left[11] == before[11]
    assert drop_repeated_runs(empty).count() == 0


def test_decontamination(spark, docs, empty):
    item = words(2, 60).upper().replace(" ", ", ", 5)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "Two words!"), (3, "Two words!"), (4, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.spans, r["items"]) for r in find_passages(docs, benchmark).collect()}
    assert found[3] == (110, [[20, 80]], ["1"]) and found[8] == (2, [[0, 2]], ["3"])
    assert found[5] == (0, [], []) and found[0] == (120, [], [])
    left = {r.doc_id: r.text for r in remove_passages(docs, benchmark).collect()}
    assert left[3].split() == (words(3, 20) + " " + words(4, 30)).split()
    assert left[5] is None and left[8] == "" and left[0] == words(1, 120)
    assert find_passages(empty, benchmark).count() == 0 and find_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_decontamination_in_blocks_equals_one_block(spark, docs, monkeypatch):
    passage = words(2, 60).split()
    items = [(i, " ".join(passage[i * 5:i * 5 + 15])) for i in range(10)]  # each overlaps the next
    benchmark = spark.createDataFrame([*items, (10, "two words"), (11, words(9, 50))], "item_id long, text string")
    twice = docs.union(docs.where("doc_id = 3 or doc_id is null"))

    def results():
        return [sorted(map(repr, f(twice, benchmark).collect())) for f in (find_passages, remove_passages)]

    whole = results()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    assert len(decontamination._blocks(benchmark)) > 2
    assert results() == whole


def test_packing_is_exact_and_gapless(spark, docs, empty):
    from tokenizers import Tokenizer
    odd = docs.union(spark.createDataFrame([(90, "ΟΔΟΣ İx Don't, éa  <|endoftext|>x...,\r\n٣ ß!", None, None, None)], SCHEMA))
    path = packing.default_tokenizer()
    placed = packing.pack(packing.token_pieces(odd, path)).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc in odd.collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        parts = [ids[i:i + 4096] for i in range(0, len(ids), 4096)]
        assert [(r.length, r.ids_crc32) for r in sorted(placed, key=lambda r: r.piece) if r.doc_id == doc.doc_id] == [
            (len(p), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for p in parts]
    sequences = {}
    for r in sorted(placed, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096 and len(sequences) == -(-sum(sequences.values()) // 4096)
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_genetic_packing_improves_on_best_fit():
    sizes = [6, 5, 5, 4, 4, 3, 3, 3, 3, 2, 2] * 9
    assert sorted(i for b in packing.evolve(sizes, 10) for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 10 for b in packing.evolve(sizes, 10))


def test_toxicity_learns_words_stems_and_roles(spark, docs, empty):
    # Made-up hostile words: "vilox" in many forms, "grubnik".
    toxic = [(f"{words(i, 30)} vilox{chr(97 + i % 20)}s grubnik {words(i + 500, 9)}", 1) for i in range(60)]
    clean = [(words(i + 1000, 40), 0) for i in range(240)]
    grammar = toxicity.learn_grammar(spark.createDataFrame([*toxic, *clean, (None, 0), ("", None)], "text string, toxic int"))
    tests = spark.createDataFrame([(1, "abc viloxzzz def"), (2, "grubnik"), (3, words(5000, 50)), (4, None), (5, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(tests, grammar).collect()}
    assert min(score[1], score[2]) > 0.3 > max(score[3], score[4], score[5])
    assert {r.doc_id for r in toxicity.drop_toxic(tests, grammar).collect()} == {3, 4, 5}
    assert toxicity.score_toxicity(empty, grammar).count() == 0


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.org/fr/x?q"), (2, "http://example.org/frx"), (3, None), (4, "no scheme"),
                                   (5, "http://notexample.org/fr/"), (6, "http://example.org")], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in filter_urls(spark, pages, [("example.org/", "block"), ("example.org/fr/", "allow")]).collect()}
    assert got == {1: ("a.example.org", "/fr/x", "example.org/fr/", "allow"), 2: ("example.org", "/frx", "example.org/", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("notexample.org", "/fr/", None, "allow"),
                   6: ("example.org", "", None, "allow")}


def test_quality_rules_and_model_run_on_odd_rows(docs, empty):
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert judged[9].n_repeat_words == 90 and judged[5].n_words == 0 and judged[10].n_words == 40_000
    assert judge_quality(empty).count() == 0
    trusted = docs.where("doc_id < 5").select("doc_id")
    model = {r.doc_id: r for r in judge_language(docs, trusted).collect()}
    assert len(model) == docs.count() and not model[5].kept and model[9].perplexity > model[0].perplexity
    assert judge_language(empty, trusted).count() == 0


def test_language_model_knows_the_order_of_words(spark):
    # Each word begins and ends alike, so that only whole words tell an order.
    vocabulary = [f"a{w}a" for w in words(20, 60).split()]
    phrases, rng = [vocabulary[i:i + 5] for i in range(0, 60, 5)], random.Random(3)
    rows = [(i, " ".join(w for p in rng.choices(phrases, k=30) for w in p), "en") for i in range(40)]
    mixed = [(100 + i, " ".join(rng.sample(t.split(), 150)), "en") for i, t, _ in rows[:10]]
    judged = {r.doc_id: r for r in judge_language(spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string"),
                                                  spark.createDataFrame([(i,) for i in range(40)], "doc_id long")).collect()}
    assert all(judged[100 + i].perplexity > 5 * judged[i].perplexity and not judged[100 + i].kept for i in range(10))


def test_language_model_equals_its_definition(spark):
    texts = ["a b c a b d", "a b c c", "b a b b a", "d a b"]

    def triples(text):
        marked = ["<", "<", *text.split(), ">"]
        return list(zip(marked, marked[1:], marked[2:]))

    levels = {3: Counter(t for text in texts for t in triples(text))}
    for k in (2, 1):
        levels[k] = Counter(run[1:] for run in levels[k + 1])

    def cut(k, n):
        seen = [max(1, sum(m == i for m in levels[k].values())) for i in range(1, 5)]
        i = min(n, 3)
        return min(max(i - (i + 1) * seen[0] / (seen[0] + 2 * seen[1]) * seen[i] / seen[i - 1], 0.1), 0.9 * i)

    def chance(run):
        if not run:
            return 1 / (len(levels[1]) + 1)
        followed = [n for r, n in levels[len(run)].items() if r[:-1] == run[:-1]]
        if not followed:
            return chance(run[1:])
        n = levels[len(run)][run]
        own = n - cut(len(run), n) if n else 0
        return (own + sum(cut(len(run), m) for m in followed) * chance(run[1:])) / sum(followed)

    model = quality_model.train(spark.createDataFrame([(0, t) for t in texts], "half int, text string"))
    rows = [(0, i, t) for i, t in enumerate(["a b d", "c", "b a new b", "d d a b c", "d d a b c"])]
    rows[-1] = rows[-2]  # a repeated row
    found = quality_model.perplexities(spark.createDataFrame(rows, "half int, text_hash long, text string"), *model).collect()
    expected = {i: np.exp(-np.mean([np.log(chance(t)) for t in triples(text)])) for _, i, text in rows}
    assert {r.text_hash: r.perplexity for r in found} == pytest.approx(expected) and len(found) == 4


def test_language_model_scores_texts_alike_alone_and_together(spark):
    texts = spark.createDataFrame([(i, words(i, 12)) for i in range(6)], "text_hash long, text string").coalesce(1)
    model = quality_model.train(texts)
    together = {r.text_hash: r.perplexity for r in quality_model.perplexities(texts, *model).collect()}
    alone = {r.text_hash: r.perplexity for r in quality_model.perplexities(texts.repartition(6), *model).collect()}
    assert len(together) == 6 and together == pytest.approx(alone)


def test_language_model_leaves_less_than_the_texts_on_disk(spark):
    def used():
        return sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())

    rows = [(i, words(i, 500), "en") for i in range(20)]
    before = used()
    judged = judge_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                            spark.createDataFrame([(i,) for i in range(20)], "doc_id long"))
    assert judged.count() == 20 and used() - before < sum(len(t) for _, t, _ in rows)


def test_secret_patterns(spark, docs, empty):
    # Made-up credentials.
    text = 'é Password = "abc123" secret=token:abcdefg AKIA' + "Z9" * 8 + " " + "0af3" * 6
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in scan_secrets(rows, learn_field(rows)).collect()}
    assert found == {1: [("assign", 'Password = "abc123'), ("access", "AKIA" + "Z9" * 8), ("hex", "0af3" * 6)], 2: [], 3: []}
    assert learn_field(empty) is None and scan_secrets(empty, None).count() == 0


def test_secret_field_judges_words_without_digits(spark):
    # Made-up credentials of letters only; the patterns miss the arrow.
    rng = random.Random(4)
    keys = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=20)) for _ in range(41)]
    rows = [(i, f"{words(i, 20)} token = {key} {words(i + 99, 20)}") for i, key in enumerate(keys[:40])]
    field = learn_field(spark.createDataFrame(rows, "doc_id long, text string"))
    text = f"{words(700, 30)} token => {keys[40]} {words(701, 30)}"
    (found,) = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), field).collect()
    assert any(s.kind == "field" and keys[40] in text[s.start:s.end] for s in found.spans)
    assert sum(s.end - s.start for s in found.spans) < 40


def test_secret_field_finds_the_best_tags_of_all_words():
    rng = np.random.default_rng(5)
    for _ in range(60):
        move = rng.normal(0, 1, (3, 3))
        move[2, 1] = -20
        vocabulary = ["word", "token", "=", "x9Y8z7", "0af3", "a:", "bcdfgh"]
        names = {n: i for i, n in enumerate(sorted({f for w in vocabulary for f in secrets.word_features(secrets.word_kind(w))}))}
        field = secrets.Field(names, rng.normal(0, 2, (len(names), 3)), move)
        text = list(rng.choice(vocabulary, 7))
        scores = np.array([field.score(secrets.word_features(secrets.word_kind(w))) for w in text])

        def value(tags):
            return scores[range(7), tags].sum() + sum(move[a, b] for a, b in zip((2, *tags), tags))

        assert value(tuple(field.tag(text, "prose"))) == pytest.approx(max(map(value, itertools.product(range(3), repeat=7))))
