"""Preparation of text corpora for training language models: sanitising, filtering,
deduplicating, decontaminating, scoring and encoding documents."""
