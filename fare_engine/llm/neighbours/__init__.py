"""Approximate nearest neighbour search by inner product, using a permutation index."""
