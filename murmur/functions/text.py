"""Text cleaning, tokenising and hashtag extraction as Spark column expressions.

Everything here maps a Column to a Column, so it works unchanged on streams and
never moves a row between partitions.  Both cleaners delete about one character
in six; Arrow does that for a batch of texts at once, much faster than Spark's
own ``regexp_replace``.

Two cleaning profiles exist because the two post pipelines disagree:

* ``trends`` keeps hashtags in the text and treats only ASCII white space as
  a separator (one regular-expression pass, then a trim);
* ``sentiment`` removes hashtags too, applies five passes in order, treats
  Unicode white space (such as the no-break space) as a separator and does
  not trim.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.compute import once
from murmur.functions.hashed import hashed_lookup

# Functions of this module travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unicode white space as Python's ``str.isspace`` defines it: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C..U+001F, space, next line, no-break space, ogham space mark,
# U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
#: One character that is not Unicode white space.
UNICODE_NON_SPACE = f"[^{UNICODE_SPACE_CLASS}]"

#: Trends cleaner, one pass after lower-casing: a leading retweet mark, a
#: mention at the start or after a space, a link, or any character outside
#: a-z, 0-9, space and '#'.  Mentions and links end at ASCII white space.
TRENDS_CLEAN_PATTERN = r"^rt |(?:^| )@[^ \t\n\x0B\f\r]*|http[^ \t\n\x0B\f\r]*|[^a-z0-9 #]"

#: Sentiment cleaner passes, applied in this order after lower-casing:
#: retweet mark, mentions, hashtags, links, anything but ASCII letters,
#: digits and space.
SENTIMENT_CLEAN_PASSES = (
    "^rt ",
    f"@{UNICODE_NON_SPACE}*",
    f"#{UNICODE_NON_SPACE}*",
    f"http{UNICODE_NON_SPACE}*",
    "[^a-zA-Z0-9 ]",
)

#: A sentiment hashtag: '#' and every following non-space character.
HASHTAG_PATTERN = f"#{UNICODE_NON_SPACE}*"

#: Hashtag tokens of the trends profile begin and end at space and line feed only.
HASHTAG_TOKEN_PATTERN = "(?:^|[ \n])(#[^ \n]*)"

#: Sentinel hashtag of a post without hashtags, per profile.
TRENDS_NO_HASHTAG = ""
SENTIMENT_NO_HASHTAG = "NONE"

#: Topic matching splits on runs of anything but Unicode letters and digits.
TOPIC_SPLIT_PATTERN = r"[^\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_without(texts: pa.Array, patterns: Sequence[str]) -> pa.Array:
    """Lower-case a batch of texts, then delete each pattern in turn."""
    out = pc.utf8_lower(texts)
    for pattern in patterns:
        pattern = re.sub(r"\\u(\w{4})", r"\\x{\1}", pattern)  # as Arrow writes code points
        out = pc.replace_substring_regex(out, pattern=pattern, replacement="")
    return out


def _lower_without(text: Column, patterns: Sequence[str]) -> Column:
    """Lower-cased text from which each pattern in turn is deleted."""
    def cleaned(texts: pa.Array) -> pa.Array:
        return lower_without(texts, patterns)

    cleaned.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(cleaned, "string")(text)


def clean_keep_hashtags(text: Column | str) -> Column:
    """Trends cleaner: lower-case, delete marks, mentions, links and symbols, trim."""
    return F.trim(_lower_without(_col(text), [TRENDS_CLEAN_PATTERN]))


def clean_strip_hashtags(text: Column | str) -> Column:
    """Sentiment cleaner: lower-case, then five deleting passes, no trim."""
    return _lower_without(_col(text), SENTIMENT_CLEAN_PASSES)


def with_sentinel(values: Column, sentinel: str) -> Column:
    """``values`` unless it is empty, else a one-element array of ``sentinel``."""
    return once(values, lambda v: F.when(F.size(v) > 0, v).otherwise(F.array(F.lit(sentinel))))


def hashtags_by_token(text: Column | str) -> Column:
    """Distinct raw '#' tokens split on space and line feed, sorted; [""] if none."""
    found = F.regexp_extract_all(_col(text), F.lit(HASHTAG_TOKEN_PATTERN), F.lit(1))
    tags = with_sentinel(F.sort_array(F.array_distinct(found)), TRENDS_NO_HASHTAG)
    return F.when(_col(text).contains("#"), tags).otherwise(F.array(F.lit(TRENDS_NO_HASHTAG)))


def hashtags_by_pattern(text: Column | str) -> Column:
    """Every '#'-run match in order, lower-cased, repeats kept; ["NONE"] if none."""
    found = F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), F.lit(0))
    return with_sentinel(F.transform(found, F.lower), SENTIMENT_NO_HASHTAG)


def space_tokens(clean_text: Column | str) -> Column:
    """Split cleaned text on single spaces and drop the empty pieces, in order."""
    return F.filter(F.split(_col(clean_text), " ", -1), lambda t: t != "")


def topic_tokens(text: Column | str) -> Column:
    """Lower-cased runs of Unicode letters and digits (empty pieces dropped)."""
    pieces = F.split(F.lower(_col(text)), TOPIC_SPLIT_PATTERN, -1)
    return F.filter(pieces, lambda t: t != "")


def drop_stop_words(tokens: Column, stop_words: list[str]) -> Column:
    """Remove tokens equal to a stop entry; order and repeats are kept."""
    if not stop_words:
        return tokens
    entry = hashed_lookup(dict.fromkeys(stop_words, 1.0))
    return F.filter(tokens, lambda t: entry(t).isNull())


def min_length(tokens: Column, n: int) -> Column:
    return F.filter(tokens, lambda t: F.length(t) >= n)
