"""Readers for the stored tables.

Each table lives as ``<tables_dir>/<name>.parquet`` and is read with its
declared schema, so that a drifted file fails loudly instead of changing
column types.  Helpers here also collapse exact copies (rows repeating a
snapshot id or a log position), which every consumer of those tables needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crible import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer tasks than cores.

    A large file written as one row group is read by a single task; CPU-heavy
    steps such as JSON decoding then run serially.  Scans that already have
    enough splits are left alone, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained article log as stored, exact copies included, spread for decoding."""
    return spread(read_table(spark, tables_dir, "message_log"))


def sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sources")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched feed responses, one row per snapshot id (stored copies collapse)."""
    return read_table(spark, tables_dir, "feed_snapshots").dropDuplicates(["snapshot_id"])


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained article log, one row per log position (stored copies collapse).

    Rows sharing a seq are whole-row copies, so a hash ``distinct`` after
    partitioning by seq removes them without sorting the log (dropping
    duplicates on seq alone keeps the string columns through ``first``,
    which Spark runs as a sort-based aggregate), and the result stays
    partitioned by seq for the steps keyed on it.
    """
    return read_table(spark, tables_dir, "message_log").repartition("seq").distinct()


def news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus")
