"""Toxicity severity scoring using ordinal regression on word features. The entry point is `severity`."""
