"""Ingestion of CSV deliveries that may contain invalid headers or malformed records."""
