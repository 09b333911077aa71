"""DataFrame -> DataFrame transforms of the review domain."""
