"""Structured Streaming jobs: capture, detection, resolution and live curation."""
