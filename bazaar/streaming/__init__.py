"""Structured Streaming jobs: order KPIs, hourly orders, review de-duplication, file ingestion."""
