"""murmur: Spark-native analytics for short social posts.

Posts arrive as landed status records or as JSON messages on a partitioned
log.  The library resolves reposts, cleans and tokenises text, extracts
hashtags, scores sentiment and reports word trends, breakdowns, rollups,
polarity statistics and collocations, on batch tables and on streams.

Every operator is a function over DataFrames built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
