"""Exact and approximate table statistics, and the exploratory reports built on them."""
