"""From raw documents to a tokenised training mix, in stages.

Each stage takes (spark, docs, data_dir), works on all rows that the stage
before kept, and returns a DataFrame.  ``run`` writes every result as Parquet
and hands it to the next stage, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.

Nulls may stand in any column, rows may repeat, and an empty table gives an
empty result.  Documents without words do not reach the mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import exact_dedup, jaccard_join, language, mixing, pieces
from murmur.llm.storage import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    The language model learns from the labelled documents given, and its
    prediction fills in ``lang`` where that is null.  Without any label there is
    no model; texts with a letter stay then, and ``lang`` stays null.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target; documents of small sources repeat."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix: doc_id, ids."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("SentencePiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
