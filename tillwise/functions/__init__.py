"""Column expressions: JSON access, strict casts, keys and digests."""
