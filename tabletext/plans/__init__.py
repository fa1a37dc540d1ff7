"""Whole jobs: the passenger chain and the word-statistics jobs."""
