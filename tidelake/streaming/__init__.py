"""Structured Streaming jobs. Each takes a streaming DataFrame, a checkpoint and output paths."""
