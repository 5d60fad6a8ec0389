"""Warehouse models and the jobs that write them, from bronze ingestion to the published star schema."""
