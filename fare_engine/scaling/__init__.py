"""Utilities for distributing work evenly across the cluster when data is skewed."""
