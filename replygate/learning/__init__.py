"""Models trained on the corpus and the reply archive."""
