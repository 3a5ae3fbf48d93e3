"""End-to-end batch jobs that ingest source data and write tables or files."""
