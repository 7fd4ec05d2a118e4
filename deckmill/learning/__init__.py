"""Rating, prediction and recommendation models fitted to decks and match results."""
