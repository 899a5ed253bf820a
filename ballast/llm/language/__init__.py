"""Language identification from a document's text, declared language and URL. The entry point is `identification`."""
