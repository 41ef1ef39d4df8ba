"""CSV and Parquet exports of the report tables.

CSV is written with a header, quotes escaped by doubling them, and no
whitespace trimming, so quotes, commas, newlines and outer spaces survive a
round trip read with the same options (``multiLine`` on).  An empty string
may come back as NULL, which CSV cannot tell apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as a CSV folder with a header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet_by_day(df: DataFrame, path: str, date_col: str = "publication_date") -> None:
    """Overwrite ``path`` with ``df`` as Parquet partitioned by the wall-clock day."""
    (df.withColumn("day", F.to_date(date_col))
     # Rebalancing gathers a day's rows but splits days too large for one task.
     .hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(path))


def read_parquet_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(full).parquet(path)
