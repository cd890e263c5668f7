"""Domain-specific DataFrame transformations."""
