"""Handwritten digit jobs: nearest neighbours, PCA and 2D embeddings."""

__all__ = []
