"""Batch entry points. Each job takes locations, runs operators and writes the results."""
