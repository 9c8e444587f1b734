"""DataFrame transformations that implement the data model."""
