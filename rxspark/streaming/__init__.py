"""Structured Streaming versions of the guard, import, dedupe and revenue jobs."""
