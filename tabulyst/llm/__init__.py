"""Prepare training data for language models: extract, filter, deduplicate, encode and pack.

Nothing else in the library depends on this package. Besides NumPy and PyArrow, its tasks need
regex, xxhash, zstandard, sentencepiece, tiktoken and tokenizers on the executors.
"""
