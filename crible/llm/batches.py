"""Arrow-batched row functions: the one way operators here run Python in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Rows handed to a batch function at once, so that the word lists of a step stay small.
STEP_ROWS = 512


def steps(batches: Iterator[pa.RecordBatch], rows: int = STEP_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, schema: str, start: Callable[[], Callable], rows: int = STEP_ROWS) -> DataFrame:
    """Map Arrow batches: ``start()`` runs once per task and returns the batch function.

    The batch function takes one record batch and returns its output columns
    in the order of ``schema``, with as many rows as it likes.  Spark bounds a
    batch by rows and by bytes, so a task holds one batch of texts at a time.
    """
    names = DataType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in steps(batches, rows):
            arrays = [a if isinstance(a, pa.Array) else pa.array(a) for a in work(batch)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, start: Callable[[], Callable]) -> DataFrame:
    """Filter whole rows: the batch function returns one boolean per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in steps(batches):
            yield batch.filter(pa.array(work(batch), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The batch's texts; a NULL text counts as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def documents(docs: DataFrame, *more: str) -> DataFrame:
    """The columns that operators on documents read, whatever else the table holds."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", *more)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, as good as drawn at random by the hash of ``key``.

    Only keys are sorted; the rows are then picked by a join with that bounded
    list.  NULL keys are left out, and of rows with one key the whole set counts
    as a single pick.
    """
    keys = (df.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(F.xxhash64(key), key).limit(rows))
    return df.join(F.broadcast(keys), key, "left_semi")
