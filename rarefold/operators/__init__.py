"""General-purpose DataFrame transformations that take column names as arguments."""
