"""Column expressions: keyed draws, similarity scores and change-feed normalisation."""
