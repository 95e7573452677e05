"""Preparing text for language-model training: quality rules, deduplication,
decontamination, mixing, sharding, archives, page text, toxicity scores, chat
formatting and token counts.  Each module is one operator on DataFrames."""
