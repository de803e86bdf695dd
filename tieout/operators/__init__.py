"""DataFrame transformations for the financial close, and the skew-safe primitives they are built on."""
