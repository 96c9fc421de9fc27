"""Structured Streaming jobs over the transfer log: routing, route counts and
per-account flows, each restartable from its checkpoint without loss or repeats."""
