"""Output storage: partitioned tables with idempotent writes, and shared scratch space."""
