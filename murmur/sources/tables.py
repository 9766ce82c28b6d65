"""Declared schemas of the post tables and a reader for a folder of them.

The folder layout is one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers never infer schemas for JSON input; they use
the declared ones below so that a malformed file cannot change the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETWEETED_STATUS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

#: Times in landed JSON keep microseconds.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

COORDINATES = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

#: A landed status record, as the collector writes it.
STATUS_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("coordinates", COORDINATES),
])

#: One message of the partitioned log (the shape a Kafka source returns).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SCHEMAS = {
    "statuses": STATUS_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "post_labels": T.StructType([
        T.StructField("status_id", T.LongType()),
        T.StructField("annotator_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
    "tracked_phrases": T.StructType([
        T.StructField("phrase_id", T.IntegerType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("list", T.StringType()),
    ]),
    "sentiment_lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
    ]),
    "singular_rules": T.StructType([
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("match", T.StringType()),
        T.StructField("replacement", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` by name.

    Parquet carries its own schema; column pruning and filter pushdown reach
    the scan because every caller selects columns declaratively.
    """
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
