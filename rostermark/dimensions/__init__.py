"""Occupation and region dimensions, and benchmarks modelled from national figures."""
