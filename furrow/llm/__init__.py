"""Preparing text corpora for language-model training.

Near-duplicate removal, web archives, line deduplication, source mixing,
document fingerprints, quality scores, binary-code search, tool-call chats,
secret scans and sequence packing. Each module holds one operator on
DataFrames and, at its end, the job that applies it to the tables of a folder.
Nothing outside this package depends on it.
"""
