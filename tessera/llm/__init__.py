"""Preparing text corpora for language-model training: archives, extraction, filtering, deduplication,
decontamination, tokenisation and sharding."""
