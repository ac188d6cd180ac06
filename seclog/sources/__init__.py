"""Readers: message logs and streams, Parquet, taxonomy text, delimited report text, JDBC."""
