"""The post message log: decoding, offset slices and Kafka options.

A log message is ``topic, partition, offset, timestamp, key, value`` where
``value`` is UTF-8 JSON, normally ``{"text": ..., "retweet": true|false}``.
Decoding parses JSON into a VARIANT so that JSON types are checked exactly:
a message is usable only when it is an object whose ``text`` member is a
non-empty JSON string, and it is a repost only when ``retweet`` is JSON true.
The parser ignores what follows a complete value, so a message is parsed as the
first member of an array whose end must be reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.compute import with_computed

#: Topic the relay jobs write to and the consumers read from.
DEFAULT_TOPIC = "tweets"

#: Follows each message in the array that is parsed.
END_MARK = "end of message"


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable post id of a message: ``topic:partition:offset``."""
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message as ``topic, partition, offset, ts, reason, text, is_retweet``.

    ``reason`` says why a message cannot be used, and is null for posts.
    """
    parsed = with_computed(messages, ["topic", "partition", "offset", "timestamp"], {"pair": F.try_parse_json(
        F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',"{END_MARK}"]')))})
    whole = F.try_variant_get("pair", "$[1]", "string") == END_MARK
    doc = F.when(whole, F.try_variant_get("pair", "$[0]", "variant"))
    doc_type = F.schema_of_variant(doc)
    text = F.try_variant_get(doc, "$.text", "string")
    text_type = F.schema_of_variant(F.try_variant_get(doc, "$.text", "variant"))
    retweet_type = F.schema_of_variant(F.try_variant_get(doc, "$.retweet", "variant"))
    retweet = F.try_variant_get(doc, "$.retweet", "boolean")
    reason = (F.when(doc.isNull(), F.lit("invalid json"))
              .when(~doc_type.startswith("OBJECT"), F.lit("not an object"))
              .when(text_type.isNull() | (text_type != "STRING"), F.lit("text missing or not a string"))
              .when(F.length(text) == 0, F.lit("empty text")))
    return parsed.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), reason.alias("reason"),
        text.alias("text"),
        F.coalesce((retweet_type == "BOOLEAN") & retweet, F.lit(False)).alias("is_retweet"))


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into decoded posts and quarantined messages.

    Returns ``(posts, quarantine)``.  ``posts`` has ``post_id, partition,
    offset, ts, text, is_retweet``; ``quarantine`` has ``topic, partition,
    offset, ts, reason`` for every message that could not be used.
    """
    staged = parse_messages(messages)
    posts = staged.where(F.col("reason").isNull()).select(
        message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("post_id"),
        "partition", "offset", "ts", "text", "is_retweet")
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "ts", "reason")
    return posts, quarantine


def offset_slice(messages: DataFrame, topic: str = DEFAULT_TOPIC, partition: int = 0,
                 min_offset: int = 0, max_offset: int = 100) -> DataFrame:
    """Undecoded messages of one partition with ``min_offset <= offset < max_offset``.

    On a Parquet log these predicates reach the scan as pushed filters.
    """
    return messages.where(
        (F.col("topic") == topic) & (F.col("partition") == partition)
        & (F.col("offset") >= min_offset) & (F.col("offset") < max_offset)
    ).select("partition", "offset", "timestamp", "key", "value")


def kafka_slice_options(servers: str, topic: str = DEFAULT_TOPIC, partition: int = 0,
                        min_offset: int = 0, max_offset: int = 100) -> dict[str, str]:
    """Reader options that make Kafka itself return one offset range."""
    import json
    return {
        "kafka.bootstrap.servers": servers,
        "assign": json.dumps({topic: [partition]}),
        "startingOffsets": json.dumps({topic: {str(partition): min_offset}}),
        "endingOffsets": json.dumps({topic: {str(partition): max_offset}}),
    }


def read_kafka_slice(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                     partition: int = 0, min_offset: int = 0, max_offset: int = 100
                     ) -> DataFrame:
    """Batch-read one offset range of a Kafka topic (needs the Kafka connector)."""
    opts = kafka_slice_options(servers, topic, partition, min_offset, max_offset)
    return spark.read.format("kafka").options(**opts).load()


def read_kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                      starting: str = "latest") -> DataFrame:
    """Subscribe to every partition of ``topic`` from ``starting`` offsets."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load())


def encode_post_message(text: Column, is_retweet: Column) -> Column:
    """JSON message value with exactly the members ``text`` and ``retweet``."""
    return F.to_json(F.struct(text.alias("text"), is_retweet.alias("retweet")))
