"""Ingestion queries and data quality audits for the topic and the archive."""
