"""Readers and writers of the workflow's tables."""
