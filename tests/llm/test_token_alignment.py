"""Token alignment of small texts, against both tokenizers called one text at a time."""

import os
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendloom.llm import token_alignment
from trendloom.llm.token_alignment import align_tokens, score_alignment

SCHEMA = "doc_id long, text string, pairs int"
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "▁ changed by one of them", "naïve 漢字 \U0001f642 text\n\n  more",
         "a<|endoftext|>b </s> <0x41>", "tab\tand\r\nline", "x" * 3000, "wide" + " " * 1_100_000 + "gap", "the end " * 20_000]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def ends(tokens: list[bytes]) -> list[int]:
    return list(accumulate(map(len, tokens)))


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 3])  # 3: nearly all pairs are dealt by pair
def test_alignment(spark, paths, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = TEXTS[:-1] if frequent > 3 else TEXTS[:-3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA)
    aligned = align_tokens(docs, *paths)
    byte_level, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    links, groups = {}, {}
    for i, text in enumerate(texts):
        links[i], groups[i] = [], ""
        if not text or "▁" in text:
            continue
        one, other = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        whole, encoders = (" " + text).encode(), token_alignment._encoders(*paths)
        a_ends = ends([encoders[0].tokens[k] for k in one])
        b_ends = ends([encoders[1].tokens[i] for i in other])
        assert a_ends[-1] == b_ends[-1] == len(whole)
        common = sorted(set(a_ends) & set(b_ends))
        ids_a, ids_b = dict(zip(a_ends, one)), dict(zip(b_ends, other))
        links[i] = [(ids_a[e], ids_b[e]) for e in common]
        parts = []
        for start, end in zip([0, *common], common):
            sides = [[str(k) for k in ids[bisect_right(own, start):bisect_right(own, end)]]
                     for own, ids in ((a_ends, one), (b_ends, other))]
            parts.append("|".join(",".join(side) for side in sides))
        groups[i] = ";".join(parts)
    counts = Counter(pair for own in links.values() for pair in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in score_alignment(aligned).collect():
        own = links[r.doc_id]
        same = r.groups == groups[r.doc_id]  # a plain value: showing how long texts differ takes minutes
        assert same, texts[r.doc_id][:40]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))


def test_long_text_and_no_rows(spark, paths):
    docs = spark.createDataFrame([(1, TEXTS[-1], 1), (None, "one two", 1)], SCHEMA)
    found = {r.doc_id: r for r in align_tokens(docs, *paths).collect()}
    assert found[1].n_a >= 40_000 and found[None].n_a == 2
    assert score_alignment(align_tokens(docs.limit(0), *paths)).count() == 0
