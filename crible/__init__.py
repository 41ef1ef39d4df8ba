"""crible: news-credibility analytics on Apache Spark.

Fetched RSS responses become article rows, article rows travel through an
append-only article log as JSON messages, a consumer validates and scores them
and upserts them into the stored article table, and batch reports summarise
that table.  Every step is a DataFrame job so that it runs the same way on a
laptop and on a cluster.

Layout:

* ``functions`` - column expressions (whitespace, dates, tokens, hashing).
* ``sources``   - table readers, RSS parsing, the article log, exports, model store.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs that read the stored tables and compose operators.
* ``streaming`` - Structured Streaming consumers and collectors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
