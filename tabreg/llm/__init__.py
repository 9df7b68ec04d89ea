"""Operators for building text corpora: filtering, deduplication, decontamination, mixing and tokens."""
