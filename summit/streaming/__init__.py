"""Structured Streaming form of the top record per group."""
