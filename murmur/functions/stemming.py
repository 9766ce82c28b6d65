"""English Snowball (Porter2) stemming and rule-table singulars of word arrays.

Posts repeat the same words over and over.  Arrow hands each batch of posts to
a task as one array, whose distinct words are stemmed once; a task remembers
the words it has met.  The functions map a Column to a Column and serve batch
and streaming plans alike.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.text import TRENDS_CLEAN_PATTERN, lower_without

# Functions of this module travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words a task remembers before it starts afresh.
REMEMBERED = 1 << 18

_VOWEL = re.compile("[aeiouy]")
#: A region starts after the first non-vowel that follows a vowel.
_REGION = re.compile("[^aeiouy]*[aeiouy]+[^aeiouy]")
#: A short syllable at the end of a word: non-vowel, vowel, then a non-vowel
#: other than w, x or Y; or a whole two-letter word of vowel then non-vowel.
_SHORT_SYLLABLE = re.compile("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$")

# Exceptional forms of the English Snowball stemmer, checked before anything
# else: special changes, special -ly cases, and invariant forms.
EXCEPTIONAL_FORMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli",
    "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe",
    "atlas": "atlas", "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}

# Words left as they are once step 1a has run.
INVARIANT_AFTER_STEP_1A = [
    "inning", "outing", "canning", "herring", "earring",
    "proceed", "exceed", "succeed",
]

# Prefixes whose end marks the start of R1 instead of the usual rule.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP_1B_SUFFIXES = ("eed", "eedly", "ed", "edly", "ing", "ingly")

# Step 2: suffix -> replacement, applied when the suffix lies in R1.
# 'ogi' also needs a preceding 'l'; 'li' a preceding valid li-ending.
STEP_2 = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able",
    "entli": "ent", "izer": "ize", "ization": "ize",
    "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al",
    "fulness": "ful", "ousli": "ous", "ousness": "ous",
    "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}
VALID_LI_ENDING = "cdeghkmnrt"

# Step 3: suffix -> replacement in R1; 'ative' must also lie in R2.
STEP_3 = {
    "tional": "tion", "ational": "ate", "alize": "al",
    "icate": "ic", "iciti": "ic", "ical": "ic",
    "ful": "", "ness": "", "ative": "",
}

# Step 4: suffixes deleted when in R2; 'ion' also needs a preceding s or t.
STEP_4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement",
    "ment", "ent", "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)

_STEP_2_SUFFIXES, _STEP_3_SUFFIXES = tuple(STEP_2), tuple(STEP_3)

_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")


def _longest_suffix(w: str, suffixes: tuple[str, ...]) -> str:
    return max((s for s in suffixes if w.endswith(s)), key=len) if w.endswith(suffixes) else ""


def _region_start(w: str, at: int) -> int:
    found = _REGION.match(w, at)
    return found.end() if found else len(w)


def _step_1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith(("ied", "ies")):
        return w[:-2] if len(w) > 4 else w[:-1]
    if w.endswith("s") and not w.endswith(("us", "ss")) and _VOWEL.search(w[:-1][:-1]):
        return w[:-1]
    return w


def _step_1b(w: str, r1: int) -> str:
    suffix = _longest_suffix(w, STEP_1B_SUFFIXES)
    stem = w[:len(w) - len(suffix)]
    if suffix in ("eed", "eedly"):
        return stem + "ee" if len(stem) >= r1 else w
    if not suffix or not _VOWEL.search(stem):
        return w
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(_DOUBLES):
        return stem[:-1]
    return stem + "e" if r1 >= len(stem) and _SHORT_SYLLABLE.search(stem) else stem


def _step_2(w: str, r1: int) -> str:
    suffix = _longest_suffix(w, _STEP_2_SUFFIXES)
    stem = w[:len(w) - len(suffix)]
    if (not suffix or len(stem) < r1 or suffix == "ogi" and not stem.endswith("l")
            or suffix == "li" and not stem.endswith(tuple(VALID_LI_ENDING))):
        return w
    return stem + STEP_2[suffix]


def _step_3(w: str, r1: int, r2: int) -> str:
    suffix = _longest_suffix(w, _STEP_3_SUFFIXES)
    stem = w[:len(w) - len(suffix)]
    return stem + STEP_3[suffix] if suffix and len(stem) >= (max(r1, r2) if suffix == "ative" else r1) else w


def _step_4(w: str, r2: int) -> str:
    suffix = _longest_suffix(w, STEP_4)
    stem = w[:len(w) - len(suffix)]
    return stem if suffix and len(stem) >= r2 and (suffix != "ion" or stem.endswith(("s", "t"))) else w


def _step_5(w: str, r1: int, r2: int) -> str:
    before = w[:-1]
    if w.endswith("e") and (len(before) >= r2 or len(before) >= r1 and not _SHORT_SYLLABLE.search(before)):
        return before
    return before if w.endswith("ll") and len(before) >= r2 else w


def porter2(word: str) -> str:
    """Stem of one lower-case word."""
    if word in EXCEPTIONAL_FORMS or len(word) <= 2:
        return EXCEPTIONAL_FORMS.get(word, word)
    w = word.removeprefix("'")
    if "y" in w:  # a consonant y is marked as Y
        w = re.sub("([aeiouy])y", r"\1Y", re.sub("^y", "Y", w))
    r1 = next((len(p) for p in R1_PREFIXES if w.startswith(p)), None) or _region_start(w, 0)
    r2 = _region_start(w, r1)
    w = _step_1a(re.sub("'s'$|'s$|'$", "", w))
    if w not in INVARIANT_AFTER_STEP_1A:
        w = _step_1b(w, r1)
        if re.search(".[^aeiouy][yY]$", w):
            w = w[:-1] + "i"
        w = _step_5(_step_4(_step_3(_step_2(w, r1), r1, r2), r2), r1, r2)
    return w.replace("Y", "y")


def _distinct_values(lists: pa.Array, values: pa.Array, of_word: pa.Array) -> pa.Array:
    """Lists of the distinct ``values`` of each list's words, in order and without nulls."""
    coded = values.dictionary_encode()
    codes = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)[of_word.to_numpy()]
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    kept = np.flatnonzero(codes >= 0)
    kept = kept[np.sort(np.unique(row[kept] * len(values) + codes[kept], return_index=True)[1])]
    offsets = np.searchsorted(row[kept], np.arange(len(lists) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), coded.dictionary.take(pa.array(codes[kept])), mask=lists.is_null())


def _each_word(words: Column, change: Callable[[str], str | None],
               split: Callable[[pa.Array], pa.Array] | None = None) -> Column:
    """``change`` every word of an ``array<string>`` column, each distinct word once; nulls stay.

    ``split`` makes lists of words from batches of another column.  Of these, only
    distinct changed words are returned and no nulls: Spark takes far longer to drop them.
    """
    def changed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str | None, str | None] = {None: None}
        for lists in map(split, batches) if split else batches:
            coded = lists.flatten().dictionary_encode()
            if len(known) > REMEMBERED:
                known = {None: None}
            distinct = coded.dictionary.to_pylist()
            for word in distinct:
                if word not in known:
                    known[word] = change(word)
            values = pa.array([known[word] for word in distinct], pa.string())
            if split:
                yield _distinct_values(lists, values, coded.indices)
                continue
            ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0)).cast(pa.int32())
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
            yield pa.ListArray.from_arrays(offsets, values.take(coded.indices), mask=lists.is_null())

    changed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(changed, "array<string>")(words)


def stem_words(words: Column) -> Column:
    """Porter2 stems of an ``array<string>`` column, element by element."""
    return _each_word(F.transform(words, F.lower), porter2)


def stem_word(word: Column) -> Column:
    """Porter2 stem of a single string column."""
    return F.element_at(stem_words(F.array(word)), 1)


def singular_stem(rules: list[tuple[str, str, str]], shortest: int) -> Callable[[str], str | None]:
    """A function from a lower-case word to its stem in singular form, None if the stem is too short."""
    def singular(word: str) -> str | None:
        stem = porter2(word)
        if len(stem) < shortest:
            return None
        for kind, match, replacement in rules:
            if kind == "exact" and stem == match:
                return replacement
            if kind == "suffix" and stem.endswith(match):
                return stem[:len(stem) - len(match)] + replacement
        return stem

    return singular


def singular_stems(words: Column, rules: list[tuple[str, str, str]], shortest: int) -> Column:
    """Stems of at least ``shortest`` characters in their singular form, as ``singularise`` gives it."""
    return F.array_compact(_each_word(F.transform(words, F.lower), singular_stem(rules, shortest)))


def trend_words(text: Column, stop: list[str], change: Callable[[str], str | None]) -> Column:
    """``change`` the words of a text as the trends cleaner leaves it; distinct, in order.

    Stop entries and '#'-tokens are left out, as are words changed to None.  Cleaning,
    splitting and changing take one step, so no list of raw words leaves the task.
    """
    left_out = frozenset(["", *stop])

    def split(texts: pa.Array) -> pa.Array:
        return pc.split_pattern(lower_without(texts, [TRENDS_CLEAN_PATTERN]), " ")

    def kept(word: str) -> str | None:
        return None if word in left_out or word.startswith("#") else change(word)

    return _each_word(text, kept, split)


def singularise(word: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Apply an ordered rule table; the first matching rule decides.

    ``rules`` holds ``(kind, match, replacement)`` in rule order.  An
    ``exact`` rule matches the whole word; a ``suffix`` rule matches its
    ending and replaces just that ending.  With no match the word is kept.
    """
    expr = None
    for kind, match, replacement in rules:
        if kind == "exact":
            cond, value = word == F.lit(match), F.lit(replacement)
        elif kind == "suffix":
            cond = word.endswith(match)
            value = F.concat(F.left(word, F.length(word) - len(match)), F.lit(replacement))
        else:
            continue
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return word if expr is None else expr.otherwise(word)
