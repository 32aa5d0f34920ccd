"""Operators that prepare text corpora for language-model training: exact and fuzzy
deduplication, quality rules, secret scans, decontamination, tokenization and sharding."""
