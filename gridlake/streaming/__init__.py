"""Structured Streaming jobs: incremental upserts of new payloads into the lake."""
