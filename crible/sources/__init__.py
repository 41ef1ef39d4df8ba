"""Readers and writers: RSS responses, the article log, exports, model tables, JDBC."""
