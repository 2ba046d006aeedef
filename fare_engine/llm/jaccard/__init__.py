"""Exact metric-space similarity join of documents, using the Jaccard distance between their word shingle sets."""
