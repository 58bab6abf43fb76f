"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and the job that applies it to the landed
tables: near-duplicate groups, packaged web archives, line-frequency quality
rules, vector search, multidimensional sharding, secret scans, byte-pair
encoding, personal-data detection, language identification and source mixing.
"""
