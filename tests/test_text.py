"""Column expressions: tokenizers, word runs, hashtags, place labels, times."""

import datetime as dt

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendloom.functions import text as T
from trendloom.functions.time import epoch_seconds, hour_label


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


SAMPLE = "Don't stop, U.S. e-mail -- OK."


def test_treebank_tokens(spark):
    assert one(spark, T.tokens("t"), SAMPLE) == \
        ["Do", "n't", "stop", ",", "U.S", ".", "e-mail", "-", "-", "OK", "."]
    assert one(spark, T.n_tokens("t"), SAMPLE) == 11
    assert one(spark, T.n_tokens("t"), None) == 0


def test_clitics_and_case(spark):
    assert one(spark, T.tokens("t"), "Vale's rally isn't over, IT'S 3.5 km") == \
        ["Vale", "'s", "rally", "is", "n't", "over", ",", "IT", "'S", "3.5", "km"]


def test_alnum_and_loose_words(spark):
    assert one(spark, T.alnum_words("t"), SAMPLE) == \
        ["don", "t", "stop", "u", "s", "e", "mail", "ok"]
    assert one(spark, T.loose_words("t"), SAMPLE) == ["don't", "stop", "u.s", "e-mail", "ok."]
    assert one(spark, T.alnum_words("t"), "café Good,") == ["caf", "good"]


def test_hashtags_keep_case_and_punctuation(spark):
    assert one(spark, T.hashtags("t"), "Vale rally #Vote #usa! #vote  #x") == \
        ["#Vote", "#usa!", "#vote", "#x"]


def test_tweet_words_drop_tags_mentions_links(spark):
    # A made-up retweet, shaped like real ones.
    text = "RT @cnn: Don't miss Vale's rally!! #Vote https://t.co/abc123"
    words = one(spark, T.tweet_words("t"), text)
    assert words == ["rt", "don", "miss", "vale", "rally", "co", "abc123"]


def test_has_word_whole_runs(spark):
    cond = T.has_word("t", ["rowan", "vale"])
    assert one(spark, cond, "Vale's speech") is True
    assert one(spark, cond, "Valentine day") is False
    assert one(spark, cond, "RowanVale") is False
    assert one(spark, cond, "ROWAN!") is True


def test_place_label(spark):
    schema = "p struct<full_name:string,country_code:string>"
    assert one(spark, T.place_label("p"), ("Austin, TX", "US"), schema) == "Austin, TXUS"
    assert one(spark, T.place_label("p"), (None, "US"), schema) == "US"
    assert one(spark, T.place_label("p"), (None, None), schema) == "None"
    assert one(spark, T.place_label("p"), None, schema) == "None"


def test_epoch_seconds_only_digits(spark):
    for raw, want in [("1420070400", 1420070400), ("None", None), ("", None),
                      ("12.5", None), ("123\n", None), (None, None)]:
        assert one(spark, epoch_seconds("t"), raw) == want


def test_hour_label_twelve_hour_clock(spark):
    schema = "t timestamp"
    assert one(spark, hour_label("t"), dt.datetime(2016, 4, 14, 16), schema) == "Apr 14 3pm-4pm"
    assert one(spark, hour_label("t"), dt.datetime(2016, 4, 15, 0), schema) == "Apr 15 11pm-12am"
    assert one(spark, hour_label("t"), dt.datetime(2016, 4, 15, 12), schema) == "Apr 15 11am-12pm"


_PY_TOKEN = regex.compile(T.TOKEN_PATTERN)
_PY_SPLIT = regex.compile(T.NT_SPLIT)


def py_tokens(text):
    if text is None:
        return None
    return _PY_TOKEN.findall(_PY_SPLIT.sub(r" \1", text))


@pytest.mark.parametrize("table", ["posts"])
def test_tokens_match_brute_force_on_real_bodies(spark, sf_small, odd_dir, table):
    """The JVM tokenizer agrees with an independent Python regex run on every body."""
    for folder in (sf_small, odd_dir):
        rows = (spark.read.parquet(f"{folder}/{table}.parquet")
                .select("body", T.tokens("body").alias("toks")).collect())
        bad = [r.body for r in rows if (r.toks if r.body is not None else None) != py_tokens(r.body)]
        assert not bad, bad[:3]


def test_whitespace_words_split_like_str_split(spark):
    text = " a\tb c d\n\ne "
    assert one(spark, T.whitespace_words("t"), text) == text.split()


def test_classifier_words(spark):
    assert one(spark, T.classifier_words("t"), "Good good!! _x_ ok... Good") == \
        sorted({"Good", "good", "!!", "_x_", "ok", "..."})
    assert one(spark, T.classifier_words("t"), None) == []


def test_sanitize(spark):
    assert one(spark, T.sanitize("t", "line"), "a\nb\r\nc") == "a b  c"
    assert one(spark, T.sanitize("t", "classifier"), "a-b:c.d") == "a b:c.d"
    assert one(spark, F.size(T.sentences_simple("t")), "a. b! c") == 3


_PIECES = list("abnNtTsSdmlrve'’-./_ 0123456789!?,éЖ\t\n") + [
    "n't", "N'T", "'s", "'re", "'LL", "U.S.", "e-mail"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_PIECES), max_size=25).map("".join),
                min_size=1, max_size=30))
def test_tokens_match_brute_force_on_random_text(spark, texts):
    rows = (spark.createDataFrame([(t,) for t in texts], "t string")
            .select("t", T.tokens("t").alias("toks")).collect())
    assert all(r.toks == py_tokens(r.t) for r in rows)
