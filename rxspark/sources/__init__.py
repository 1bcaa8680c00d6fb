"""Declared-schema reads, the versioned table store, snapshots and table maintenance."""
