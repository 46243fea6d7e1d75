"""The part-of-speech tagger and the per-candidate noun and gerund reports."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from trendloom.functions.pos import _step, best_tags, possible_tags, tagged_tokens, with_pos_tags
from trendloom.plans.pos import tagged_word_counts
from trendloom.schemas import CANDIDATES, POSTS


# Sentences made up and tagged by hand for these tests.
TAGGED = """
The/DT senator/NN was/VBD running/VBG ./.
Rowan/NNP Vale/NNP spoke/VBD quickly/RB to/TO 3/CD voters/NNS !/.
They/PRP want/VBP to/TO run/VB the/DT city/NN ./.
A/DT long/JJ run/NN is/VBZ good/JJ for/IN you/PRP ./.
The/DT greedy/JJ banker/NN lost/VBD his/PRP$ money/NN ./.
She/PRP hopes/VBZ the/DT plan/NN works/VBZ ./.
Her/PRP$ dumb/JJ idea/NN failed/VBD ./.
I/PRP saw/VBD her/PRP ./.
You/PRP can/MD vote/VB for/IN Marsh/NNP ./.
The/DT vote/NN was/VBD unfair/JJ ./.
He/PRP does/VBZ n't/RB know/VB that/DT man/NN ./.
We/PRP like/VBP the/DT new/JJ policy/NN ./.
It/PRP looks/VBZ like/IN a/DT scandal/NN ./.
There/EX is/VBZ no/DT hope/NN ./.
The/DT broken/JJ window/NN cost/VBD 20/CD dollars/NNS ./.
Taxes/NNS hurt/VBP poor/JJ families/NNS ,/, and/CC they/PRP know/VBP it/PRP ./.
My/PRP$ friend/NN 's/POS house/NN burned/VBD ./.
Reading/VBG the/DT news/NN makes/VBZ me/PRP angry/JJ ./.
The/DT old/JJ mayor/NN will/MD help/VB the/DT teachers/NNS ./.
They/PRP hate/VBP the/DT war/NN ./.
A/DT dishonest/JJ reporter/NN wrote/VBD the/DT story/NN ./.
He/PRP should/MD not/RB waste/VB our/PRP$ time/NN ./.
That/DT debate/NN was/VBD a/DT waste/NN ./.
We/PRP need/VBP better/JJR schools/NNS ./.
Why/WRB did/VBD she/PRP leave/VB the/DT party/NN ?/.
The/DT lazy/JJ clerk/NN never/RB answers/VBZ ./.
People/NNS say/VBP he/PRP is/VBZ winning/VBG ./.
The/DT economy/NN grows/VBZ slowly/RB in/IN small/JJ towns/NNS ./.
The/DT national/JJ bank/NN closed/VBD ./.
I/PRP told/VBD them/PRP a/DT funny/JJ story/NN ./.
Some/DT workers/NNS feared/VBD the/DT huge/JJ debt/NN ./.
She/PRP has/VBZ taken/VBN the/DT job/NN ./.
Who/WP won/VBD the/DT race/NN ?/.
He/PRP is/VBZ a/DT brave/JJ soldier/NN and/CC a/DT proud/JJ father/NN ./.
They/PRP may/MD lose/VB the/DT seat/NN in/IN June/NNP ./.
Tobias/NNP Wren/NNP likes/VBZ taxes/NNS ./.
You/PRP love/VBP that/DT song/NN ./.
Our/PRP$ love/NN was/VBD real/JJ ./.
""".strip().splitlines()


@pytest.mark.parametrize("line", TAGGED)
def test_hand_tagged_sentences(line):
    pairs = [tuple(pair.rsplit("/", 1)) for pair in line.split()]
    assert list(zip([token for token, _ in pairs], best_tags([token for token, _ in pairs]))) == pairs


def _cost_of(toks, tags):
    cost, before, starts = 0.0, ".", True
    for token, tag in zip(toks, tags):
        cost += _step(before, tag) + dict(possible_tags(token, starts))[tag]
        before, starts = tag, token in (".", "!", "?")
    return cost


def test_no_other_tags_are_cheaper():
    words = ["that", "her", "like", "run", "quari", "Vale", "waste", "boxes", "failed", ".", "to"]
    chance = random.Random(5)
    for _ in range(60):
        toks = chance.choices(words, k=6)
        options, starts = [], True
        for token in toks:
            options.append([tag for tag, _ in possible_tags(token, starts)])
            starts = token == "."
        cheapest = min(_cost_of(toks, tags) for tags in itertools.product(*options))
        assert _cost_of(toks, best_tags(toks)) == pytest.approx(cheapest)


def test_texts_without_words_and_long_ones(spark):
    # The long text has no word with a single tag, so its whole way stays open to the end.
    df = spark.createDataFrame([(1, None), (2, ""), (3, "quari " * 20_000), (4, "Do n't go")], "id int, t string")
    got = {r.id: r.pos for r in with_pos_tags(df, "t").collect()}
    assert got[1] is None and got[2] == [] and len(got[3]) == 20_000
    assert [(p.token, p.tag) for p in got[4]] == [("Do", "VB"), ("n't", "RB"), ("go", "VB")]


def test_exploded_tags_match_array_tags(spark, sf_small):
    posts = spark.read.parquet(f"{sf_small}/posts.parquet").select("post_id", "body")
    arrays = (with_pos_tags(posts, "body")
              .select("post_id", F.inline("pos")).groupBy("token", "tag").count())
    rows = tagged_tokens(posts, "body", keep=["post_id"]).groupBy("token", "tag").count()
    assert arrays.exceptAll(rows).count() == 0 and rows.exceptAll(arrays).count() == 0


def test_nouns_keep_case_and_capitalised_stop_words(spark):
    # Made-up politics posts. "Amp" opens a sentence, so it is tagged NN, and as
    # written it is not the stop word "amp", so it is kept.
    posts = spark.createDataFrame([
        (1, "politics", "a", "Amp rally. Rowan Vale likes policy and amp policy", "1",
         "RC_2007-10.json"),
        (2, "politics", "b", "Rowan Vale hates taxes, running", "1", "RC_2007-10.json"),
        (3, "news", "c", "Rowan Vale policy", "1", "RC_2007-10.json")], POSTS)
    cands = spark.createDataFrame([(1, "Rowan Vale", "X")], CANDIDATES)
    nouns = {r.word: r.n for r in tagged_word_counts(posts, cands, ["amp", "and"], ["NN"])
             .collect()}
    assert nouns["policy"] == 2 and nouns["Amp"] == 1 and "amp" not in nouns
    gerunds = {r.word for r in tagged_word_counts(posts, cands, [], ["VBG"]).collect()}
    assert gerunds == {"running"}


def test_tokens_with_equal_tags_share_one_object(spark):
    assert possible_tags("blorfing", False) is possible_tags("snarfing", False)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "10000")
        with_pos_tags(spark.createDataFrame([("a text",)], "body string"), "body")
        assert int(spark.conf.get(name)) <= 500
    finally:
        spark.conf.set(name, before)
