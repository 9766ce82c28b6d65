"""The operators applied to the tables of a folder, one ``<table>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (address_filter, exact_dedup, filter_audit, jaccard_join, language, licences, mixing, pieces,
                        repeats, token_files, token_links, warc)
from murmur.llm.storage import new_folder, saved

#: Addresses known to be wanted or not: verdict, host with its subdomains, start of the path.
ADDRESS_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
                 ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_dedup.label_repeats(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix(_documents(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_documents(spark, data_dir), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    path = new_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and its group of near duplicates."""
    return jaccard_join.link_documents(_documents(spark, data_dir))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in documents."""
    return licences.find_licences(_documents(spark, data_dir))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that repeat across documents."""
    return repeats.repeated_passages(_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(_documents(spark, data_dir), model_file).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", pieces.decode(F.col("ids"), model_file).alias("text"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, at each step of every order."""
    return filter_audit.audit_text_filters(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl the address of every page, by rules or else by its spelling."""
    return address_filter.judge(spark.read.parquet(f"{data_dir}/pages.parquet"), ADDRESS_RULES)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common these links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = saved(token_links.align(_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model")), "aligned")
    return token_links.rate_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
