"""DataFrame transformations that process all instruments at once."""
