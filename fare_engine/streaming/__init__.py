"""Structured Streaming versions of the jobs. Each resumes from its checkpoint without data loss or duplicates."""
