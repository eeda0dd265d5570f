"""Operators that prepare text corpora for training language models: tokens, duplicates, secrets,
licences, quality and mixing, each as a DataFrame → DataFrame function."""
