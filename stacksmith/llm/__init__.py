"""Preparation of training data for language models: grading, deduplication, decontamination,
secret scans, rules, URL filters, chat formatting, token counts, packing and sharding."""
