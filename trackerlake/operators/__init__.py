"""DataFrame-to-DataFrame transformations that persist only scratch data."""
