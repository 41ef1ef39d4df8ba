"""Jobs over the stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the stored tables as ``<name>.parquet``.  Jobs that
write (exports, the log, saved models, table versions) do so in a fresh
folder under the session's checkpoint folder (``crible.session.run_folder``).
"""
