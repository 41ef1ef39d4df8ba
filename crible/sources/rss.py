"""RSS 2.0 responses to item rows.

A fetched response is parsed with Spark's XML reader (``from_xml``) in
permissive mode, so a malformed document lands in ``_corrupt_record`` instead
of failing the job, and one broken feed leaves the others alone.  Fields are
declared as arrays of strings: a repeated element then keeps every value and
the first one is taken, an empty element gives ``''`` and a missing one NULL.
Only unqualified ``title``, ``description`` and ``pubDate`` children of
``rss/channel/item`` are read; namespaced siblings such as
``media:description`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RSS_SCHEMA = (
    "channel struct<item: array<struct<title: array<string>, description: array<string>, "
    "pubDate: array<string>>>>, _corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Prolog (declaration, comments, processing instructions, doctype), then the
# root element's name.
_PROLOG = r"^\s*+(?:<\?[\s\S]*?\?>\s*+|<!--[\s\S]*?-->\s*+|<!DOCTYPE[^>\[]*(?:\[[\s\S]*?\])?\s*>\s*)*"
ROOT_NAME = _PROLOG + r"<([^\s/>!?]+)"
# The last closing tag, followed only by whitespace, comments or processing instructions.
# Possessive repeats keep long runs of blanks off the matcher's stack.
_TRAILER = r"(?:\s++|<!--[\s\S]*?-->|<\?[\s\S]*?\?>)*+\z"
LAST_CLOSE = r"</([^\s>]+)\s*>" + _TRAILER
EMPTY_ROOT = _PROLOG + r"<[^\s/>!?]+[^>]*/>" + _TRAILER

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"


def parse_body(body: Column) -> Column:
    return F.from_xml(body, RSS_SCHEMA, XML_OPTIONS)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the response yields a document) and ``items``.

    ``items`` is the array of ``struct<title, description, pub_date>`` in
    document order, empty for a document without items and NULL for a failed
    response.  Parsing runs only for responses that came back below 400.
    """
    # A byte-order mark may precede the prolog; it is no part of the document.
    body = F.regexp_replace("body", "^\uFEFF", "")
    answered = F.col("http_status").isNotNull() & F.col("body").isNotNull()
    ok_status = answered & (F.col("http_status") < 400)
    parsed = F.when(ok_status, parse_body(body))
    # The marker column keeps the optimizer from moving filters on the parsed
    # columns below this point, where each mention would parse the body again.
    with_doc = snapshots.withColumn("_doc", parsed).withColumn("_slice", F.spark_partition_id())
    # The XML reader stops at the end of the root element; content after it
    # still makes the document malformed.
    closes_root = ((F.regexp_extract(body, LAST_CLOSE, 1) == F.regexp_extract(body, ROOT_NAME, 1))
                   & (F.regexp_extract(body, ROOT_NAME, 1) != "")) | body.rlike(EMPTY_ROOT)
    malformed = (F.col("_doc").isNull() | F.col("_doc._corrupt_record").isNotNull()
                 | (F.trim(body) == "") | ~closes_root)
    reason = (F.when(F.col("_slice") < 0, F.lit(None).cast("string"))
              .when(~answered, F.lit(NO_RESPONSE))
              .when(F.col("http_status") >= 400, F.lit(HTTP_ERROR))
              .when(malformed, F.lit(MALFORMED)))
    items = F.transform(
        F.coalesce(F.col("_doc.channel.item"), F.array()),
        lambda it: F.struct(
            F.element_at(it["title"], 1).alias("title"),
            F.element_at(it["description"], 1).alias("description"),
            F.element_at(it["pubDate"], 1).alias("pub_date"),
        ),
    )
    return (with_doc
            .withColumn("reason", reason)
            .withColumn("items", F.when(F.col("reason").isNull(), items))
            .drop("_doc", "_slice"))
