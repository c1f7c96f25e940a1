"""Readers and writers for landed tables, CSV and JSON text, weights, scores and merged tables."""
