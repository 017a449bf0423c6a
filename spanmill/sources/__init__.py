"""Readers for tables, topics, folders and archives, all with explicit schemas."""
