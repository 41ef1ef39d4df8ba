"""Saving and loading a classifier as two Parquet tables.

``<path>/terms`` holds ``term, idf, coef`` and ``<path>/meta`` one row with
the intercept, the class names and the training row count.  The metadata is
written last and checked first, so a half-written or missing model fails to
load instead of scoring with an empty model.

Several models can lie in one folder, each under its own name.  A small file names
the adopted one; replacing that file is how scorers change over to another model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crible import schemas
from crible.sources import fs

ADOPTED = "adopted.txt"


class ModelNotFound(FileNotFoundError):
    """Raised when no complete model is stored at a path."""


def save(terms: DataFrame, meta: DataFrame, path: str) -> None:
    terms.select("term", "idf", "coef").write.mode("overwrite").parquet(f"{path}/terms")
    meta.select(*schemas.MODEL_META.fieldNames()).coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def load(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(terms, meta)`` of the model at ``path``; raises ``ModelNotFound`` when absent."""
    meta_path = f"{path}/meta"
    if not fs.exists(spark, meta_path):
        raise ModelNotFound(f"no model stored at {path}")
    try:
        meta = spark.read.schema(schemas.MODEL_META).parquet(meta_path)
        terms = spark.read.schema(schemas.MODEL_TERMS).parquet(f"{path}/terms")
        if meta.limit(1).count() == 0:
            raise ModelNotFound(f"model at {path} has no metadata row")
    except ModelNotFound:
        raise
    except Exception as exc:
        raise ModelNotFound(f"no model stored at {path}") from exc
    return terms, meta


def adopt(spark: SparkSession, folder: str, name: str) -> None:
    """Make the model ``name`` in ``folder`` the one that scorers load."""
    load(spark, f"{folder}/{name}")
    fs.write_text(spark, f"{folder}/{ADOPTED}", name)


def load_adopted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The adopted model of ``folder``; raises ``ModelNotFound`` when none was adopted."""
    if not fs.exists(spark, f"{folder}/{ADOPTED}"):
        raise ModelNotFound(f"no model adopted in {folder}")
    return load(spark, f"{folder}/{fs.read_text(spark, f'{folder}/{ADOPTED}')}")
