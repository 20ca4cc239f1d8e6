"""Preparation of text corpora for language-model training: scoring,
filtering, de-duplication, decontamination, tokenising and packing of
documents, repair of conversations and exact vector search."""
