"""Operators for preparing text corpora: near-duplicate joins, extraction, deduplication,
decontamination, mixing, search, chat formatting, toxicity, web archives and token counts."""
