"""Benchmark a staff roster against the labour market using Spark."""

__version__ = "0.1.0"
