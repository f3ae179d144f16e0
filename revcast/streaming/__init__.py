"""Structured Streaming jobs: continuous bronze loading and silver upserts."""
