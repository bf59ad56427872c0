"""DataFrame-to-DataFrame steps of the cleaning job and its statistics."""
