"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: outside data is read with these schemas, and the stored
article table always has the same twelve columns in the same order.
"""

from pyspark.sql import types as T

SOURCES = T.StructType([
    T.StructField("source_key", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("max_items", T.IntegerType()),
    T.StructField("prior_status", T.StringType()),
    T.StructField("prior_score", T.DoubleType()),
    T.StructField("urls", T.ArrayType(T.StringType())),
])

FEED_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("url_rank", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

MESSAGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The eight fields of an article, as carried in a message and stored in news.
ARTICLE_FIELDS = [
    T.StructField("news_uid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("publication_date", T.TimestampNTZType()),
    T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("verification_status", T.StringType()),
    T.StructField("confidence_score", T.DoubleType()),
]
ARTICLE_COLUMNS = [f.name for f in ARTICLE_FIELDS]

NEWS = T.StructType(
    [T.StructField("id", T.LongType())]
    + ARTICLE_FIELDS
    + [
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("processing_date", T.TimestampNTZType()),
    ]
)
NEWS_COLUMNS = [f.name for f in NEWS]

CORPUS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

MODEL_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("idf", T.DoubleType()),
    T.StructField("coef", T.DoubleType()),
])

MODEL_META = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("negative_label", T.StringType()),
    T.StructField("positive_label", T.StringType()),
    T.StructField("n_train", T.LongType()),
])

TABLES = {
    "sources": SOURCES,
    "feed_snapshots": FEED_SNAPSHOTS,
    "message_log": MESSAGE_LOG,
    "news": NEWS,
    "corpus": CORPUS,
}
