"""Whitespace, case and token expressions.

Two notions of whitespace are in play.  Article fields and scoring text are
stripped of Unicode whitespace (the White_Space property plus the separators
U+001C..U+001F), so the no-break spaces common in French typography go too.
The report cleaner, in contrast, collapses only ASCII whitespace and keeps
no-break spaces.  Both are spelled out as explicit character classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed at either end by the Unicode strip.
UNICODE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# ASCII whitespace: space, tab, LF, VT, FF, CR.
ASCII_SPACE_CLASS = r"[ \t\n\x{0B}\f\r]"
# A token is a run of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def unicode_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Each run is tried once, from its first character, so long runs inside a text cost no more than other text.
    pattern = rf"^{UNICODE_SPACE_CLASS}++|(?<!{UNICODE_SPACE_CLASS}){UNICODE_SPACE_CLASS}++$"
    # Most texts have nothing to remove; their first and last characters tell, without a search of the whole text.
    ends = F.concat(F.substring(col, 1, 1), F.substring(col, -1, 1))
    return F.when(ends.rlike(UNICODE_SPACE_CLASS), F.regexp_replace(col, pattern, "")).otherwise(col)


def collapse_ascii_spaces(col: Column) -> Column:
    """Replace each run of ASCII whitespace by one space, then trim spaces."""
    return F.trim(F.regexp_replace(col, rf"{ASCII_SPACE_CLASS}+", " "))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text (NULL text gives no tokens)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def with_tokens(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """``df`` plus column ``name``: the tokens of ``text_col``, extracted once per row.

    ``unigrams_and_bigrams`` refers to its token array several times; passing
    it this column instead of the ``tokens`` expression keeps the regular
    expression from running once per reference.
    """
    return df.withColumn(name, tokens(F.col(text_col)))


def unigrams_and_bigrams(toks: Column) -> Column:
    """The tokens followed by each pair of neighbouring tokens joined by a space.

    Give it a token column (see ``with_tokens``), not an expression: the
    array is referenced three times.
    """
    rest = F.slice(toks, 2, F.greatest(F.size(toks), F.lit(1)))
    # zip_with pads the shorter array with NULL, so the last pair is (last, NULL).
    pairs = F.zip_with(toks, rest, lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.concat(toks, F.filter(pairs, lambda t: t.isNotNull()))


def explode_terms(df: DataFrame, keep: list[str], toks_col: str, outer: bool = False) -> DataFrame:
    """``*keep, term``: one row per unigram and per bigram of the token column.

    Each token is zipped with its successor (``arrays_zip``; the last one
    gets NULL) and each pair gives two rows, the token and ``token + ' ' +
    successor``.  Unlike ``unigrams_and_bigrams`` this uses no higher-order
    function, so tokenising and exploding stay in one generated-code stage.
    Rows come per pair, not in ``unigrams_and_bigrams`` order, which only
    counts care about.  Without ``outer``, NULL terms are dropped; with it
    every input row keeps at least one row and extra rows have term NULL.
    """
    toks = F.col(toks_col)
    rest = F.slice(toks, 2, F.greatest(F.size(toks), F.lit(1)))
    pairs = df.select(*keep, F.explode_outer(F.arrays_zip(toks.alias("a"), rest.alias("b"))).alias("_pair"))
    first, second = F.col("_pair.a"), F.col("_pair.b")
    terms = pairs.select(*keep, F.explode_outer(F.array(first, F.concat(first, F.lit(" "), second))).alias("term"))
    return terms if outer else terms.filter(F.col("term").isNotNull())


def uid(source_key: Column, title: Column) -> Column:
    """Article identity: hex MD5 of ``source_key::lower(title)`` in UTF-8."""
    return F.md5(F.encode(F.concat(source_key, F.lit("::"), F.lower(title)), "UTF-8"))
