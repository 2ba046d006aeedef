"""DataFrame transformations that implement the business rules without writing to tables."""
