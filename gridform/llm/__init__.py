"""Preparing text corpora for training language models: quality, language,
duplicates, mixing, token counts, packing, archives, licences and vector search."""
