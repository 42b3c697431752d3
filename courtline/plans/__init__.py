"""DataFrame transformations that build the derived domain tables."""
