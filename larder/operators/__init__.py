"""DataFrame-to-DataFrame transformations. Storage paths are left to the caller."""
