"""Preparation of text for training language models.

One module per operation: language identification, licence scan, URL filter,
document fingerprints, source mixing, sharding, SentencePiece sampling,
pseudonyms for personal data, near-duplicate search and quality rules. Each
takes and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
