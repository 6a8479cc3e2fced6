"""Column-level functions: JSON reads, cleaners, strict casts, page properties."""
