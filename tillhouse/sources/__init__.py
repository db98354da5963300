"""Data sources and sinks: data folders, CSV exports, catalog tables and JDBC."""
