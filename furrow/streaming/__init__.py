"""Structured Streaming jobs: live cash board, invoice status, late-entry alerts, and the incremental upserts."""
