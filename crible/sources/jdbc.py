"""The article table in a relational database.

Reading splits the table into parallel range scans on ``id``; the bounds come
from one ``min``/``max`` query, and the result does not depend on the number
of partitions.  Zone-less timestamps are read as ``timestamp_ntz``.

Writing stages a batch of accepted records in parallel with ``write.jdbc``
into a staging table keyed by the batch id, then applies it with a single
set-based ``MERGE`` that follows the upsert rule (first record fixes the
content, last record fixes the verdict).  Staging rows of a batch that was
already merged are ignored, so a retried batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import schemas

NEWS_DDL_TYPES = (
    "news_uid VARCHAR(255), title VARCHAR(32000), summary VARCHAR(32000), source VARCHAR(100), "
    "verification_status VARCHAR(20)"
)


def read_news(spark: SparkSession, url: str, table: str = "news", num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """The whole table, scanned in ``num_partitions`` parallel ranges of ``id``."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT min(id) AS lo, max(id) AS hi FROM {table}").load().first())
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    df = (spark.read.format("jdbc").options(url=url, **props)
          .option("dbtable", table).option("partitionColumn", "id")
          .option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
          .option("numPartitions", str(max(1, num_partitions)))
          .option("preferTimestampNTZ", "true").load())
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.NEWS])


MERGE_SQL = """
MERGE INTO {table} t
USING (
  SELECT f.news_uid, f.title, f.summary, f.source, f.publication_date, f.event_date, f.ingest_ts AS first_ts,
         l.verification_status, l.confidence_score, l.ingest_ts AS last_ts, f.seq AS first_seq
  FROM {stage} f
  JOIN (SELECT news_uid, min(seq) AS s0, max(seq) AS s1 FROM {stage}
        WHERE batch_id = {batch} AND news_uid IS NOT NULL GROUP BY news_uid) k
    ON f.news_uid = k.news_uid AND f.seq = k.s0
  JOIN {stage} l ON l.news_uid = k.news_uid AND l.seq = k.s1
  WHERE f.batch_id = {batch} AND l.batch_id = {batch}
    AND NOT EXISTS (SELECT 1 FROM {applied} a WHERE a.batch_id = {batch})
) s ON (t.news_uid = s.news_uid)
WHEN MATCHED THEN UPDATE SET verification_status = s.verification_status,
  confidence_score = s.confidence_score, last_seen = s.last_ts, processing_date = s.last_ts
WHEN NOT MATCHED THEN INSERT (id, news_uid, title, summary, source, publication_date, event_date,
  verification_status, confidence_score, first_seen, last_seen, processing_date)
  VALUES ({base} + s.first_seq + 1, s.news_uid, s.title, s.summary, s.source, s.publication_date, s.event_date,
  s.verification_status, s.confidence_score, s.first_ts, s.last_ts, s.last_ts)
"""

LOOSE_SQL = """
INSERT INTO {table} (id, news_uid, title, summary, source, publication_date, event_date,
  verification_status, confidence_score, first_seen, last_seen, processing_date)
SELECT {base} + seq + 1, news_uid, title, summary, source, publication_date, event_date,
  verification_status, confidence_score, ingest_ts, ingest_ts, ingest_ts
FROM {stage} WHERE batch_id = {batch} AND news_uid IS NULL
  AND NOT EXISTS (SELECT 1 FROM {applied} a WHERE a.batch_id = {batch})
"""


def merge_batch(spark: SparkSession, records: DataFrame, url: str, batch_id: int, base: int,
                table: str = "news", stage: str = "news_stage", applied: str = "news_batches",
                properties: dict | None = None) -> None:
    """Stage ``records`` (seq, ingest_ts, eight article columns) and merge them once.

    ``base`` is the id base (largest id before the first batch).  The merge,
    the NULL-uid inserts and the record of the applied batch run in one
    transaction.
    """
    props = dict(properties or {})
    (records.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.format("jdbc").options(url=url, dbtable=stage, createTableColumnTypes=NEWS_DDL_TYPES, **props)
     .mode("append").save())
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for k, v in props.items():
        java_props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        args = dict(table=table, stage=stage, applied=applied, batch=int(batch_id), base=int(base))
        stmt.executeUpdate(MERGE_SQL.format(**args))
        stmt.executeUpdate(LOOSE_SQL.format(**args))
        stmt.executeUpdate(f"INSERT INTO {applied} (batch_id) SELECT {int(batch_id)} FROM {table} "
                           f"WHERE NOT EXISTS (SELECT 1 FROM {applied} WHERE batch_id = {int(batch_id)}) "
                           f"FETCH FIRST 1 ROWS ONLY")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
