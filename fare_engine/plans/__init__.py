"""Batch jobs that apply the operators, write tables, report their results and raise on failure."""
