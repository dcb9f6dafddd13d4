"""DataFrame transformations that are resilient to data skew from hot keys."""
