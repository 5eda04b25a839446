"""Structured Streaming jobs: landing files as they arrive and keeping silver stops current."""
