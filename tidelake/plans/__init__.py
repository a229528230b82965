"""Batch jobs, one module per domain. Each job takes a session and the folder of raw tables."""
