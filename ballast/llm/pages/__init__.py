"""Main text extraction from web pages using tag path ratios. The entry point is `extraction`."""
