"""Structured Streaming jobs: feed ingest, streamed quotes and price-change feeds."""
