"""Readers: stored tables, text, JSON lines, delimited files, JDBC, Kafka, sockets."""

from logbeam.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
