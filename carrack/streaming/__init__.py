"""Structured Streaming jobs that keep outputs current as lines land."""
