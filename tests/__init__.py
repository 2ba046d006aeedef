"""Tests for fare_engine."""
