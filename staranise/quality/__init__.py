"""Data quality checks and diagnostic reports for investigating failures."""
