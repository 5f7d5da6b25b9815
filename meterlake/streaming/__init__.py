"""Structured Streaming jobs: message intake, streaming loads and continuously updated views."""
