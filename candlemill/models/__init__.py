"""Statistical models that are fitted on the stored bars and score them."""
