"""Euclidean distance operators: nearest neighbors, k-NN voting and silhouette scores."""

__all__ = []
