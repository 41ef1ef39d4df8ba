"""Session helpers: building a session and locating the shared work folder.

Jobs that write intermediate or output tables (exports, the article log,
versioned table states, streaming checkpoints, saved models) put them under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
Only when the session has none (a local run or a test) is a fresh local
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crible.sources import fs

#: Folders that ``materialize`` made inside the current ``passing_tables`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app: str = "crible") -> SparkSession:
    """A session with the settings the jobs are tuned for (UI off, AQE on).

    ``master=None`` leaves the master to ``spark-submit`` or the environment.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (builder.appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering a local one only when none is set."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="crible-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def _parquet_safe(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.NullType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_parquet_safe(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _parquet_safe(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _parquet_safe(dtype.keyType) and _parquet_safe(dtype.valueType)
    return True


def materialize(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Cuts the lineage of results that several later steps read, so they are
    computed once and a lost executor does not trigger their recomputation.
    The copy is a Parquet table in a new folder under the shared checkpoint
    folder: one pass computes and writes it, where an RDD checkpoint of an
    unpersisted plan computes it twice (once for the action, once to save),
    and later scans get column pruning and row-group statistics.  Schemas
    Parquet cannot hold (untyped NULL columns) fall back to the checkpoint.
    ``schema`` reads the copy with other types that are stored alike.
    """
    spark = df.sparkSession
    if not _parquet_safe(df.schema):
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    path = run_folder(spark, "materialized")
    if _passing.get() is not None:
        _passing.get().append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` writes inside the block once the block ends.

    For work that is repeated without end, such as micro-batches: their results
    must be written elsewhere inside the block.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            fs.delete(spark, path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint folder."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/crible/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
