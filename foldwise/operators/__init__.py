"""Operators used by the jobs: profiling, feature processing, models, splitting and evaluation."""
