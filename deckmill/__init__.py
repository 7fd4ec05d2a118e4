"""Deckmill: a Spark warehouse for card-game tournaments, from fetched pages to metrics."""

__version__ = "0.1.0"
