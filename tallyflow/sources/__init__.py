"""Batch sources and sinks: files, SQL views over files, JDBC databases and catalog tables."""
