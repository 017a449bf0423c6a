"""Idempotent writers for tables, topics and remote-write endpoints."""
