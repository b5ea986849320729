"""Readers that parse raw files into typed tables, and idempotent table writers."""
