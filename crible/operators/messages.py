"""Article messages: encoding, decoding, validation and the stored-table shape.

Messages are UTF-8 JSON objects with the eight article keys.  Decoding parses
each text once into a ``VARIANT`` (``try_parse_json``), which tells an absent
key from an explicit JSON null, keeps non-string values as their JSON text,
and lets quoted or junk scores and unreadable dates be flagged instead of
failing the job.  Validation turns those flags and the stored table's column
limits into one reject reason per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crible import schemas
from crible.functions import dates

TEXT_KEYS = ["news_uid", "title", "summary", "source", "verification_status"]
DATE_KEYS = ["publication_date", "event_date"]
SCORE_KEY = "confidence_score"
ALL_KEYS = sorted(TEXT_KEYS + DATE_KEYS + [SCORE_KEY])

# Column limits of the stored table, in characters.
MAX_UID_CHARS = 255
MAX_SOURCE_CHARS = 100
MAX_STATUS_CHARS = 20

# Reject reasons, in the order they are checked.
NULL_VALUE = "null_value"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NULL_TITLE = "null_title"
UID_TOO_LONG = "uid_too_long"
SOURCE_TOO_LONG = "source_too_long"
STATUS_TOO_LONG = "status_too_long"
BAD_SCORE = "bad_score"
BAD_DATE = "bad_date"

DEFAULT_STATUS = "pending"
# A number of a JSON text, after all that is none: strings may hold digits.
NUMBER_OUTSIDE_STRINGS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# How a valid JSON text begins when it is an object.
OBJECT_START = r"^[ \t\r\n]*+\{"
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
NUMERIC_VARIANTS = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


# ---------------------------------------------------------------- encoding

def encode(articles: DataFrame) -> DataFrame:
    """Add ``value``: the JSON text of the eight article columns, nulls written out."""
    body = F.struct(
        "news_uid", "title", "summary", "source",
        dates.iso_text(F.col("publication_date")).alias("publication_date"),
        dates.iso_text(F.col("event_date")).alias("event_date"),
        "verification_status", "confidence_score",
    )
    return articles.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


# ---------------------------------------------------------------- decoding

def _text_value(raw: Column, kind: Column, source: Column, key: str) -> Column:
    return (F.when(raw.isNull() | F.is_variant_null(raw), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(raw, "$", "string"))
            .otherwise(_json_text(source, key)))


def _json_text(source: Column, key: str) -> Column:
    """The JSON text of a key's value, with members and digits as they were sent.

    JSON readers turn numbers into their own form, so numbers are read as strings,
    marked by a digest that the record itself cannot hold.
    """
    mark = F.md5(source)
    quoted = F.regexp_replace(source, F.lit(NUMBER_OUTSIDE_STRINGS), F.concat(F.lit('$1"'), mark, F.lit('$2"')))
    value = F.from_json(quoted, f"`{key}` string")[key]
    return F.regexp_replace(value, F.concat(F.lit('"?'), mark, F.lit('([^"]*)"?')), F.lit("$1"))


def _names_where(conditions: list[tuple[str, Column]]) -> Column:
    """The names whose condition is true, in the given order.

    Built as a concatenation of one-element arrays rather than
    ``array_compact``, which is a higher-order ``filter``: those have no
    generated code, and one of them would take the whole decoding
    projection out of whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in conditions])


def decode(log: DataFrame) -> DataFrame:
    """Decode every record; adds the article columns, flags and ``reject_reason``.

    Input columns: ``seq, ingest_ts, msg_key, value``.  Output keeps them and
    adds ``is_object``, the eight typed article columns, ``bad_fields``,
    ``present_keys``, ``summary_present`` and ``reject_reason`` (NULL when the record is accepted).

    Each stage is a named column so that every parse runs once per row.
    """
    # Of a repeated key the last value counts, as in most JSON readers.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value.  Between a bracket and an end mark
    # anything else in the text breaks the array or makes it longer.  The mark is the
    # text's own digest, which the text cannot hold.
    df = log.withColumn("_mark", F.md5("value"))
    df = df.withColumn("_a", F.try_parse_json(F.concat(F.lit("["), "value", F.lit(', "'), "_mark", F.lit('"]'))))
    whole = ((F.try_variant_get("_a", "$[1]", "string") == F.col("_mark"))
             & F.try_variant_get("_a", "$[2]", "variant").isNull())
    df = (df.withColumn("_v", F.when(whole, F.try_variant_get("_a", "$[0]", "variant"))).drop("_a", "_mark")
          .withColumn("is_object", F.col("_v").isNotNull() & F.col("value").rlike(OBJECT_START)))
    for k in ALL_KEYS:
        df = df.withColumn(f"_r_{k}", F.when(F.col("is_object"), F.variant_get(F.col("_v"), f"$.{k}", "variant")))
    for k in ALL_KEYS:
        df = df.withColumn(f"_k_{k}", F.schema_of_variant(F.col(f"_r_{k}")))
    for k in DATE_KEYS:
        text = F.when(F.col(f"_k_{k}") == "STRING", F.variant_get(F.col(f"_r_{k}"), "$", "string"))
        df = df.withColumn(f"_p_{k}", dates.iso_parts(text))

    def raw(k):
        return F.col(f"_r_{k}")

    def kind(k):
        return F.col(f"_k_{k}")

    def non_null(k):
        return raw(k).isNotNull() & ~F.is_variant_null(raw(k))

    cols = {k: _text_value(raw(k), kind(k), F.col("value"), k) for k in TEXT_KEYS}
    score_text = F.variant_get(raw(SCORE_KEY), "$", "string")
    cols[SCORE_KEY] = (F.when(~non_null(SCORE_KEY), F.lit(None).cast("double"))
                       .when(kind(SCORE_KEY).rlike(NUMERIC_VARIANTS),
                             F.try_variant_get(raw(SCORE_KEY), "$", "double"))
                       .when((kind(SCORE_KEY) == "STRING") & score_text.rlike(DECIMAL_TEXT),
                             F.trim(score_text).try_cast("double")))
    for k in DATE_KEYS:
        cols[k] = dates.iso_from_parts(F.col(f"_p_{k}"))
    df = df.select(*log.columns, "_v", "is_object", *[F.col(f"_r_{k}") for k in ALL_KEYS],
                   *[cols[k].alias(k) for k in schemas.ARTICLE_COLUMNS])

    bad = {SCORE_KEY: non_null(SCORE_KEY) & F.col(SCORE_KEY).isNull()}
    for k in DATE_KEYS:
        bad[k] = non_null(k) & F.col(k).isNull()
    bad_fields = _names_where([(k, bad[k]) for k in sorted(bad)])
    present_keys = _names_where([(k, raw(k).isNotNull()) for k in ALL_KEYS])
    df = df.select(*log.columns, "_v", "is_object", *schemas.ARTICLE_COLUMNS,
                   F.when(F.col("is_object"), bad_fields).alias("bad_fields"),
                   F.when(F.col("is_object"), present_keys).alias("present_keys"),
                   F.coalesce(raw("summary").isNotNull(), F.lit(False)).alias("summary_present"))

    # The first branch never fires.  As it is not deterministic, the optimizer leaves
    # filters on decoded columns above this point; further down they would decode
    # every record a second time.
    reason = (F.when(F.spark_partition_id() < 0, F.lit(None).cast("string"))
              .when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_v").isNull(), F.lit(INVALID_JSON))
              .when(~F.col("is_object"), F.lit(NOT_OBJECT))
              .when(F.col("title").isNull(), F.lit(NULL_TITLE))
              .when(F.length("news_uid") > MAX_UID_CHARS, F.lit(UID_TOO_LONG))
              .when(F.length("source") > MAX_SOURCE_CHARS, F.lit(SOURCE_TOO_LONG))
              .when(F.length("verification_status") > MAX_STATUS_CHARS, F.lit(STATUS_TOO_LONG))
              .when(F.array_contains("bad_fields", SCORE_KEY), F.lit(BAD_SCORE))
              .when(F.array_contains("bad_fields", "publication_date")
                    | F.array_contains("bad_fields", "event_date"), F.lit(BAD_DATE)))
    return df.withColumn("reject_reason", reason).drop("_v")


DECODED_COLUMNS = ["seq"] + schemas.ARTICLE_COLUMNS + ["bad_fields", "present_keys"]


def decoded_objects(decoded: DataFrame) -> DataFrame:
    """The typed article columns of records whose value is a JSON object."""
    return decoded.filter("is_object").select(*DECODED_COLUMNS)


def validation(decoded: DataFrame) -> DataFrame:
    return decoded.select("seq", F.col("reject_reason").isNull().alias("accepted"), "reject_reason")


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNotNull())


def conform(accepted_records: DataFrame) -> DataFrame:
    """Accepted records in the stored table's shape, with column defaults.

    ``verification_status`` defaults to ``pending`` only for a batch without that
    column; a record that lacks the key keeps its NULL.  ``id`` is assigned on insert.
    """
    status = (F.col("verification_status") if "verification_status" in accepted_records.columns
              else F.lit(DEFAULT_STATUS))
    return accepted_records.select(
        "seq", F.lit(None).cast("long").alias("id"),
        "news_uid", "title", "summary", "source", "publication_date", "event_date",
        status.alias("verification_status"), "confidence_score",
        F.col("ingest_ts").alias("first_seen"), F.col("ingest_ts").alias("last_seen"),
        F.lit(None).cast("timestamp_ntz").alias("processing_date"))
