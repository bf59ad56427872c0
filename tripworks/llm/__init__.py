"""Preparation of text corpora for language-model training: identification, filtering, joins, packing and output."""
