"""DataFrame -> DataFrame operators: decoding, revisions, staging, marts,
analytics, quality checks, planning and forecasting."""
