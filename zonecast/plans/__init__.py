"""Reusable query plans that handle data skew."""
