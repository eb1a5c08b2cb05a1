"""Structured Streaming versions of the landing jobs.

Each stream keeps its progress in a checkpoint folder and writes through
idempotent sinks: a micro-batch replayed after a failure rewrites the same
output instead of adding to it.
"""
