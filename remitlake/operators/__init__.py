"""DataFrame transformations that implement the data lake's business rules."""
