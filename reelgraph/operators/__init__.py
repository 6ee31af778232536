"""DataFrame transformations that are independent of where their tables are stored."""
