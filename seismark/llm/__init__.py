"""Preparation of language-model training data: filtering, near-duplicates, mixing, packing, scoring."""
