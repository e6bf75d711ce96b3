"""Storage layer: append-only tables, atomically replaced tables and scratch space."""
