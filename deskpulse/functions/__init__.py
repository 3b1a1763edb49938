"""Column-level vocabulary and statistics helpers."""
