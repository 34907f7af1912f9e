"""End-to-end jobs: range loads, backfills, the marts build, the nightly
refresh, the quality suite and the weekly retrain."""
