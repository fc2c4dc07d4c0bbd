"""Models that are trained on the tables or supplied by the caller."""
