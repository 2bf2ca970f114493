"""Readers and writers for tables, files and logs on any file system that Spark supports."""
