"""Preparing text corpora for language-model training: filters, de-duplication,
decontamination, search, formatting and packing."""
