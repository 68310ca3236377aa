"""DataFrame-to-DataFrame racing transformations. They take no file paths."""
