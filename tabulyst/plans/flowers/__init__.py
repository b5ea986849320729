"""Flower measurement jobs: nearest-neighbour classification and silhouette analysis."""

__all__ = []
