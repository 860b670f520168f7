"""Structured Streaming jobs: continuous ingest and continuously maintained cohort figures."""
