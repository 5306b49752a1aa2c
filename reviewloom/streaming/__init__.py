"""Structured Streaming jobs: continuous curation of uploads and live category counts."""
