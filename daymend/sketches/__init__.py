"""Approximate queries on small, mergeable sketches, for cases where an exact answer needs a large shuffle."""
