"""A part-of-speech tagger with Penn Treebank tags that weighs a word by its neighbours.

Tokens come from ``text.tokens``. Each token has one or more possible tags: from a word
list, or from its shape and ending. Which of them fits depends on the tags around it
("to run", "a run"), so the cheapest sequence of tags is chosen for the text as a whole
(Viterbi's method). Costs are stated by hand, as there is no tagged text to learn from.

Null texts have no tags, empty ones an empty list. Texts are never cut.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from trendloom.functions.text import tokens
from trendloom.session import use_small_batches

# English words by tag. A word with several tags prefers the first that lists it.
WORDS = {
    "TO": "to",
    "POS": "'s",
    "DT": "a an the this these those each every some any no all both either neither another that",
    "PRP$": "my our your his its their her",
    "PRP": "i me we us you he him she it they them her myself yourself himself herself itself "
           "ourselves themselves",
    "CC": "and or but nor yet plus",
    "MD": "can could will would shall should may might must 'll",
    "EX": "there",
    "WP": "who whom what",
    "WDT": "which that",
    "WRB": "when where why how",
    "IN": "of in on at by for with about against between into through during before after above below "
          "from up down out off over under since until while because if than as like per via upon "
          "within without among across toward so that",
    "VBZ": "is has does says goes gets makes takes 's",
    "VBP": "am are 're 'm 've have do know think say want need like love hate",
    "VBD": "was were had did said went got made took saw knew came gave won lost ran told thought "
           "spoke wrote held left felt kept met led began found stood",
    "VBN": "been done gone known seen taken given broken won lost told held left written spoken made found",
    "VB": "be do have go get make take say see know come give run win lose tell think vote help like "
          "love hate want need hope leave keep waste let put tell ask",
    "RB": "not n't very too also just only now then here there again once never always often still even "
          "already soon so well really quite almost maybe perhaps",
    "JJS": "best worst most least",
    "JJR": "better worse more less",
    "JJ": "good bad great new old big small other same own few many much such strong weak dumb smart nice "
          "fair unfair broken crazy perfect calm wise greedy lazy decent rude dishonest honest angry happy "
          "sad scary ugly funny huge tiny long short high low young early late free full empty poor rich "
          "right wrong true false real clear sure ready hard easy fast slow open public private local "
          "whole dear cheap clean dirty dark bright kind cruel brave proud red green blue black white",
    "UH": "oh yes wow hey ok please",
    "NN": "run vote help love hate hope need waste fraud evening morning spring king ring wedding "
          "family bill speed seed deal goal animal proposal table trouble anything everything nothing "
          "something thing building meeting scandal signal hospital festival capital news media",
    "NNS": "people police men women children",
}

# Tags that can follow a tag, the most usual first. A full stop also begins a text.
FOLLOWERS = {
    ".": "DT PRP NNP IN NN NNS RB JJ CC PRP$ VBG WRB WP EX UH CD MD VB JJR JJS WDT TO VBN",
    ",": "CC DT PRP NN JJ VBG NNS NNP RB IN WDT PRP$ VBD VBN WP WRB CD VBZ UH EX VBP MD VB TO",
    "DT": "NN JJ NNS NNP JJS VBG CD RB JJR VBN",
    "PRP$": "NN JJ NNS JJS VBG NNP CD RB VBN JJR",
    "PRP": "VBP VBD VBZ MD RB TO CC DT IN VB PRP$ JJ VBG WRB",
    "POS": "NN JJ NNS NNP JJS VBG CD VBN",
    "JJ": "NN NNS NNP JJ IN CC TO CD VBG",
    "JJR": "NN IN NNS JJ CC",
    "JJS": "NN NNS JJ IN CC",
    "CD": "NNS NN JJ IN TO CC NNP CD VBP VBD",
    "NN": "IN VBZ VBD MD NN CC TO RB NNS POS VBG VBN WDT WP WRB DT PRP JJ VBP",
    "NNS": "IN VBP VBD MD CC TO RB VBN VBG WDT WP WRB POS NN DT PRP JJ",
    "NNP": "NNP VBZ VBD MD IN POS CC TO RB NN NNS WP VBP",
    "IN": "DT NN PRP$ NNP NNS PRP JJ CD VBG RB EX IN WP WRB WDT JJS JJR",
    "TO": "VB DT PRP$ NN NNP PRP NNS JJ RB CD VBG",
    "MD": "VB RB PRP",
    "VB": "DT PRP PRP$ NN JJ IN NNS TO RB NNP VBN CC CD VBG WP WRB JJR",
    "VBP": "DT RB VBN VBG JJ IN PRP TO PRP$ NNS NN NNP CD CC WP WRB VB JJR JJS",
    "VBZ": "DT RB VBN VBG JJ IN TO PRP PRP$ NN NNS NNP CD CC WP WRB VB JJR JJS",
    "VBD": "DT RB VBN VBG JJ IN PRP TO PRP$ NN NNS NNP CD CC WP WRB VB JJR JJS",
    "VBN": "IN DT TO RB NN PRP NNS JJ CC PRP$ VBG VBN CD NNP",
    "VBG": "DT NN IN TO PRP PRP$ NNS JJ RB NNP CC CD",
    "RB": "JJ VB RB VBN VBD VBG VBZ VBP IN DT JJR TO CD MD PRP CC NN",
    "CC": "DT NN NNS JJ PRP NNP VBD RB VBZ VBP VB VBG PRP$ IN VBN MD CD EX",
    "WP": "VBZ VBD PRP MD VBP DT NNP RB NNS NN",
    "WDT": "VBZ VBD MD VBP PRP DT RB NNP NNS NN",
    "WRB": "PRP DT JJ TO VBD VBZ VBP MD NNP RB NNS NN",
    "EX": "VBZ VBP VBD MD RB",
    "UH": "PRP DT UH NN NNP CC JJ RB VB IN",
}
# Signs may stand anywhere, and after them anything goes that goes after a comma.
SIGNS = {".", ",", ":", "SYM"}

# Costs: one place further down in a list of followers; a tag that is not in that list;
# one place further down among a word's own tags.
PLACE, UNUSUAL, SECOND_TAG = 0.1, 4.0, 0.5

# Endings of words that are in no list, with their possible tags.
ENDINGS = [(regex.compile(pattern), tags.split()) for pattern, tags in [
    (r"..ing$", "VBG NN JJ"),
    (r"..ed$", "VBD VBN JJ"),
    (r"...ly$", "RB JJ"),
    (r"..(?:tion|sion|ment|ness|ity|ism|ship|ance|ence|ology)$", "NN"),
    (r"..(?:ous|ful|ive|ble|al|less|ish|ic)$", "JJ NN"),
    (r"...est$", "JJS NN"),
    (r"..[^su]s$", "NNS VBZ"),
    (r"", "NN VB VBP JJ VBD"),
]]
_NUMBER = regex.compile(r"[0-9]+(?:[.,/-][0-9]+)*")
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")
_CAPITAL = regex.compile(r"\p{Lu}")
_SENTENCE_END = {".", "!", "?"}


def _tags_by_word() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for tag, words in WORDS.items():
        for word in words.split():
            found.setdefault(word, []).append(tag)
    return found


_LISTED = _tags_by_word()
_STEP = {tag: {after: i * PLACE for i, after in enumerate(line.split())} for tag, line in FOLLOWERS.items()}


def _step(tag: str, after: str) -> float:
    if after in SIGNS:
        # "I saw her." ends with a pronoun; "her" as in "her house" needs a noun.
        return UNUSUAL if tag == "PRP$" else 0.0
    return _STEP["," if tag in SIGNS and tag != "." else tag].get(after, UNUSUAL)


@lru_cache(maxsize=1_000)
def _options(tags: tuple[str, ...]) -> tuple[tuple[str, float], ...]:
    """The tags with their costs, as one object for all tokens that have the same ones."""
    return tuple((tag, i * SECOND_TAG) for i, tag in enumerate(tags))


@lru_cache(maxsize=50_000)
def possible_tags(token: str, starts_sentence: bool) -> tuple[tuple[str, float], ...]:
    """The tags that a token can have, each with the cost of choosing it."""
    low = token.lower()
    if low in _LISTED:
        tags = _LISTED[low]
    elif token in _SENTENCE_END:
        tags = ["."]
    elif token == ",":
        tags = [","]
    elif token in (":", ";", "-", "--"):
        tags = [":"]
    elif _NUMBER.fullmatch(token):
        tags = ["CD"]
    elif not _LETTER_OR_DIGIT.search(token):
        tags = ["SYM"]
    elif _CAPITAL.match(token) and not starts_sentence:
        tags = ["NNP"]
    else:
        tags = next(tags for ending, tags in ENDINGS if ending.search(low))
        if _CAPITAL.match(token):
            tags = [tags[0], "NNP", *tags[1:]]
    return _options(tuple(tags))


def best_tags(toks) -> list[str]:
    """The cheapest sequence of tags for the tokens of a text.

    A token with a single tag parts what comes before it from what comes after, so each
    stretch between two such tokens is settled on its own.
    """
    done: list[str] = []
    before, stretch, starts = ".", [], True
    for token in toks:
        options = possible_tags(token, starts)
        starts = token in _SENTENCE_END
        if len(options) > 1:
            stretch.append(options)
            continue
        tag = options[0][0]
        if stretch:
            done += _settle(before, stretch, tag)
            stretch = []
        done.append(tag)
        before = tag
    return done + _settle(before, stretch, None)


def _settle(before: str, stretch: list, after: str | None) -> list[str]:
    # Short stretches return all the time, as unlisted words with one ending have equal options.
    return (_settle_short if len(stretch) <= 4 else _cheapest)(before, tuple(stretch), after)


def _cheapest(before: str, stretch: tuple, after: str | None) -> list[str]:
    """Tags of the words between a word tagged ``before`` and one tagged ``after``, if any."""
    # Cheapest way to each tag of the latest word: its cost, and the tags as (tag, earlier).
    ways = {before: (0.0, None)}
    for options in stretch:
        longer = {}
        for tag, own in options:
            cost, earlier = min(((c + _step(last, tag), way) for last, (c, way) in ways.items()),
                                key=lambda found: found[0])
            longer[tag] = (cost + own, (tag, earlier))
        ways = longer
    _, way = min(((c + (_step(last, after) if after else 0.0), way) for last, (c, way) in ways.items()),
                 key=lambda found: found[0])
    tags = []
    while way is not None:
        tag, way = way
        tags.append(tag)
    return tags[::-1]


_settle_short = lru_cache(maxsize=50_000)(_cheapest)


def _tag_batch(toks: pd.Series) -> pd.Series:
    return toks.map(lambda t: None if t is None else best_tags(t))


def tag_tokens(toks: Column) -> Column:
    """array<struct<token, tag>> for a column holding a token array."""
    tags = F.pandas_udf(_tag_batch, ArrayType(StringType()))(toks)
    return F.arrays_zip(toks.alias("token"), tags.alias("tag"))


def with_pos_tags(df, text: str, out: str = "pos", tokens_col: str = "_tokens"):
    """Add ``out``: the (token, tag) pairs of ``text``, tokenising it once."""
    use_small_batches(df.sparkSession)
    tagged = df.withColumn(tokens_col, tokens(F.col(text))).withColumn(out, tag_tokens(F.col(tokens_col)))
    return tagged.withColumn(out, F.col(out).cast("array<struct<token:string,tag:string>>")).drop(tokens_col)


def tagged_tokens(df, text: str, keep=()):
    """One row per token: (keep..., token, tag)."""
    return with_pos_tags(df.select(*keep, text), text, "_pos").select(*keep, F.inline("_pos"))
