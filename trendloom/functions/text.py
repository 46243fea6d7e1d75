"""Text column expressions: tokenizers, word runs, hashtags and place labels.

All of them are built from Spark's own regular-expression and array
functions, so they run inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as str.split() sees it: ASCII space, tab and line breaks, the
# information separators, NEL, and the Unicode space separators.
_SPACE_CLASS = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Tokens in the style of the Penn Treebank tokenizer: a word-final n't, an
# English clitic ending a word, a run of letters and digits of any script
# joined by single '-', '.' or '/', or else one non-space character.
TOKEN_PATTERN = (r"(?i)n't\b|'(?:s|re|ve|ll|d|m)\b|[\p{L}\p{N}]+(?:[-./][\p{L}\p{N}]+)*"
                 rf"|[^{_SPACE_CLASS}]")
# A word-final n't is split off its word before tokenizing ("Don't" -> "Do n't").
NT_SPLIT = r"(?i)(n't)\b"

WHITESPACE = f"[{_SPACE_CLASS}]"
NON_SPACE_RUN = f"[^{_SPACE_CLASS}]+"

# Classifier words: runs of letters, digits and underscore, or runs of
# anything else that is not white space.
CLASSIFIER_WORD = rf"[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_{_SPACE_CLASS}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Treebank-style tokens, punctuation included, case kept."""
    split = F.regexp_replace(_col(text), NT_SPLIT, " $1")
    return F.regexp_extract_all(split, F.lit(TOKEN_PATTERN), 0)


def n_tokens(text) -> Column:
    """Number of tokens, 0 for a null text."""
    return F.coalesce(F.size(tokens(text)), F.lit(0)).cast("int")


def alnum_words(text) -> Column:
    """Maximal runs of ASCII a-z and 0-9 in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z0-9]+"), 0)


def loose_words(text) -> Column:
    """Lower-case, blank runs of two or more non-alphanumerics, split on white space.

    A single punctuation mark stays inside its word, so 'ok.' and 'u.s' are words.
    """
    blanked = F.regexp_replace(F.lower(_col(text)), "[^0-9a-z]{2,}", " ")
    return F.regexp_extract_all(blanked, F.lit(NON_SPACE_RUN), 0)


def whitespace_words(text) -> Column:
    """Pieces of the text between runs of white space, empty pieces dropped."""
    return F.regexp_extract_all(_col(text), F.lit(NON_SPACE_RUN), 0)


def is_ascii_alnum(word) -> Column:
    return _col(word).rlike(r"^[0-9A-Za-z]+\z")


def has_word(text, terms) -> Column:
    """True when the lower-cased text has one of the terms as a whole a-z0-9 run."""
    alternatives = "|".join(sorted(t.lower() for t in terms))
    return F.lower(_col(text)).rlike(f"(?<![a-z0-9])(?:{alternatives})(?![a-z0-9])")


def contains_all(text, terms) -> Column:
    """True when the lower-cased text contains every term as a substring."""
    low = F.lower(_col(text))
    cond = F.lit(True)
    for term in terms:
        cond = cond & low.contains(term.lower())
    return cond


def contains_any(text, terms) -> Column:
    low = F.lower(_col(text))
    cond = F.lit(False)
    for term in terms:
        cond = cond | low.contains(term.lower())
    return cond


# A piece of the text between single spaces that starts with '#': a '#' at the
# start or right after a space, up to the next space.
HASHTAG = r"(?<![^ ])#[^ ]*"
# A maximal run of a-z, 0-9, '#' and '@' of two or more characters that does
# not start with '#', '@' or 'http'.
TWEET_WORD = r"(?<![a-z0-9#@])(?![#@]|http)[a-z0-9#@]{2,}"


def hashtags(text) -> Column:
    """Pieces of the text split on single spaces that start with '#', as written."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG), 0)


def tweet_words(text) -> Column:
    """Candidate keyword pieces of a tweet before stop words are removed.

    The text is lower-cased and everything outside a-z, 0-9, '#' and '@' is
    blanked; pieces starting with '#', '@' or 'http' and one-character pieces
    are dropped.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TWEET_WORD), 0)


def place_label(place, sep: str = "") -> Column:
    """Place name followed by country code; 'None' when there is no place."""
    place = _col(place)
    name, code = place.getField("full_name"), place.getField("country_code")
    missing = place.isNull() | (name.isNull() & code.isNull())
    joined = F.concat(F.coalesce(name, F.lit("")), F.lit(sep), F.coalesce(code, F.lit("")))
    return F.when(missing, F.lit("None")).otherwise(joined)


def sanitize(text, mode: str = "line") -> Column:
    """'line' turns line breaks into spaces; 'classifier' blanks all but 0-9a-zA-Z.:"""
    if mode == "line":
        return F.regexp_replace(_col(text), r"[\r\n]", " ")
    if mode == "classifier":
        return F.regexp_replace(_col(text), r"[^0-9a-zA-Z.:]", " ")
    raise ValueError(f"unknown sanitize mode {mode!r}")


def sentences_simple(text) -> Column:
    """Pieces of a text split at '.', '!', '?' and line breaks."""
    return F.split(F.coalesce(_col(text), F.lit("")), r"[.!?\r\n]")


def classifier_words(text) -> Column:
    """Distinct classifier words of a text, sorted by code point."""
    words = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(CLASSIFIER_WORD), 0)
    return F.array_sort(F.array_distinct(words))
