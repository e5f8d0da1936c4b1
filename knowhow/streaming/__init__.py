"""Structured Streaming forms of the incremental parts of the pipeline."""
