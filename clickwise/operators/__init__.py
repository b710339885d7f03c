"""Distributed building blocks: running totals, quantiles, vocabularies, metrics."""
