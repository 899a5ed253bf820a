"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering. The entry point is `join`."""
