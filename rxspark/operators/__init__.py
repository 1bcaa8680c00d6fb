"""Checks, guards, lookups, key generation, validated loads and updates."""
