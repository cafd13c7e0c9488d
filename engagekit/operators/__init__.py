"""Reusable distributed operators: deduplication, profiling, ranking, sampling, layout."""
