"""Declared schemas, Parquet and CSV readers, and atomically replaced catalog tables."""
