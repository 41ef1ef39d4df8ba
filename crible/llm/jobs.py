"""The operators of this package applied to the stored tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Tokenizer files
are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crible.llm import (decontamination, main_text, near_duplicates, packing, personal_data, quality, secrets,
                        simhash, token_counts, toxicity)
from crible.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_text(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts of identifiers, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    words = F.array_join(F.transform("words", lambda w: F.concat_ws(":", F.lit("word"), w["start"], w["end"])), ",")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("entities", 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif("entities", F.lit("")), words).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages inside documents, by document and item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether its lines are mostly content."""
    docs = table(spark, tables_dir, "documents")
    return quality.judge(docs, quality.train(docs, table(spark, tables_dir, "labels")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents")

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))

    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                        "score", "predicted")


def token_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and where to cut those above 4,096 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = table(spark, tables_dir, "pages")
    return (main_text.extract_main_text(pages, main_text.train(pages))
            .withColumn("n_chars", F.length("text").cast("long")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    kinds = F.transform("credentials", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    rank = F.create_map(*(F.lit(x) for kind in (*secrets.KINDS, secrets.RANDOM)
                          for x in (kind, (*secrets.KINDS, secrets.RANDOM).index(kind))))
    ordered = F.array_sort(F.transform(
        F.concat("credentials", "random"),
        lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"),
                           s["kind"].alias("kind"))))
    return found.select("doc_id", *counts, F.sha2(_span_text("credentials"), 256).alias("base_sha256"),
                        _span_text(ordered).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those that differ in three bits or fewer."""
    return simhash.similar_documents(table(spark, tables_dir, "documents"))
