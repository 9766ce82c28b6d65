"""Every stage of the corpus pipeline on small and odd tables. All texts are made up."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SOUNDS = {"aa": ["kra", "vok", "zin", "tuk"], "bb": ["lei", "oua", "mée", "sio"]}


def text(seed: int, lang: str, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(SOUNDS[lang], k=n)) + f" {seed}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i, k), k if i % 5 else None, f"s{i % 2}", 0) for i in range(120) for k in [("aa", "bb")[i % 2]]]
    rows += [(200, text(0, "aa").upper(), "aa", "s0", 0), (201, text(1, "bb") + " more", "bb", None, 0),
             (202, None, "aa", "s0", None), (203, "12 !?", "aa", "s0", 0), (204, "", None, None, 0), (200, text(0, "aa").upper(), "aa", "s0", 0)]
    return spark.createDataFrame(rows, DOCS)


def test_language_stage_fills_in_languages(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {*range(120), 200, 201}
    filled = [r for r in kept if r.doc_id % 5 == 0 and r.doc_id < 120]
    assert sum(r.lang == ("aa", "bb")[r.doc_id % 2] for r in filled) >= len(filled) - 1


def test_language_stage_without_labels_keeps_texts(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(120), 200, 201}


def test_copies_and_near_copies_go(spark, docs):
    distinct = pipeline.drop_equal_texts(spark, docs, "")
    ids = sorted(r.doc_id for r in distinct.collect())
    assert ids == [*range(1, 120), 200, 201, 203, 204] and distinct.columns == docs.columns
    far = sorted(r.doc_id for r in pipeline.drop_near_duplicates(spark, distinct, "").collect())
    assert len(far) == len(ids) - 1 and {1, 201} - set(far)


def test_mix_and_pieces(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("doc_id in (202, 204)").count() == 0
    rows = pipeline.encode_pieces(spark, docs, "").collect()
    assert len(rows) == docs.count() and all(len(r.ids) > 0 for r in rows if r.doc_id < 120)


def test_whole_pipeline(spark, docs):
    folder = tempfile.mkdtemp(prefix="murmur-pipeline-")
    docs.write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).where("size(ids) = 0").count() == 0
    docs.limit(0).write.mode("overwrite").parquet(f"{folder}/none/documents.parquet")
    assert pipeline.run(spark, f"{folder}/none").count() == 0
