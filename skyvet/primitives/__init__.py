"""Exact primitives for grouped operations that stay parallel under heavy data skew."""
