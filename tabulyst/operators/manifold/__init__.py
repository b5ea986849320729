"""Two-dimensional embeddings of vectors. Each method returns ``x`` and ``y`` for every input id."""

__all__ = []
