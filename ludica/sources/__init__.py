"""Readers and writers: raw dumps, JSON lines, Python-literal lines, CSV, JDBC, tables."""
