"""Structured Streaming ingest, upsert and live aggregates over the raw
order and item streams."""
