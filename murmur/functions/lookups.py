"""Compile configuration tables into literal Spark expressions.

Stop lists, the sentiment lexicon, singular rules and tracked phrases are
settings that people keep, not data: they do not grow with the posts.  Each is
normalised with Spark, then fetched and turned into literals (hash sets, hashed
tables, CASE chains).  Per-post work can then run as narrow, shuffle-free
expressions that also work on streams, at one cost per word for any list length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import UNICODE_SPACE_CLASS, topic_tokens


def strip_unicode_space(c: Column) -> Column:
    """Remove white space (Unicode sense) from both ends of a string."""
    return F.regexp_replace(c, f"^[{UNICODE_SPACE_CLASS}]+|[{UNICODE_SPACE_CLASS}]+$", "")


def stop_set(stop_words: DataFrame) -> list[str]:
    """The effective stop set: english entries as given, custom entries trimmed.

    Case is kept, empty entries are ignored.
    """
    entry = F.when(F.col("list") == "custom", strip_unicode_space(F.col("word"))) \
             .otherwise(F.col("word"))
    words = (stop_words.select(entry.alias("w"))
             .where(F.col("w").isNotNull() & (F.length("w") > 0))
             .distinct())
    return sorted(r.w for r in words.collect())


def singular_rule_list(rules: DataFrame) -> list[tuple[str, str, str]]:
    """Rules as ``(kind, match, replacement)`` in ascending ``rule_order``."""
    rows = rules.select("rule_order", "kind", "match", "replacement").collect()
    return [(r.kind, r.match, r.replacement)
            for r in sorted(rows, key=lambda r: r.rule_order)]


@dataclass
class Lexicon:
    """Sentiment lexicon reduced to three lookups.

    ``scores``: mean polarity of each word's polar rows; ``intensities``:
    mean intensity of each modifier; ``negations``: negation words.
    """

    scores: dict[str, float] = field(default_factory=dict)
    intensities: dict[str, float] = field(default_factory=dict)
    negations: list[str] = field(default_factory=list)


def lexicon_from_table(lexicon: DataFrame) -> Lexicon:
    polar = (lexicon.where((F.col("kind") == "polar") & F.col("polarity").isNotNull())
             .groupBy("word").agg(F.avg("polarity").alias("v")))
    mods = (lexicon.where((F.col("kind") == "modifier") & F.col("intensity").isNotNull())
            .groupBy("word").agg(F.avg("intensity").alias("v")))
    negs = lexicon.where(F.col("kind") == "negation").select("word").distinct()
    return Lexicon(
        scores={r.word: r.v for r in polar.collect()},
        intensities={r.word: r.v for r in mods.collect()},
        negations=sorted(r.word for r in negs.collect()),
    )


def phrase_list(phrases: DataFrame) -> list[tuple[int, list[str]]]:
    """Tracked phrases as ``(phrase_id, distinct words)``; word-less phrases dropped."""
    words = phrases.select("phrase_id", F.array_distinct(topic_tokens("phrase")).alias("words"))
    rows = words.where(F.size("words") > 0).collect()
    return sorted((r.phrase_id, sorted(r.words)) for r in rows)
