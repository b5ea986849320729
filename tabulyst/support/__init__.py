"""Shared helpers for the operators: checkpoints, bounded collects and Arrow batches."""
