"""Shared column expressions for surrogate keys, exact rates and parsing dirty text."""
