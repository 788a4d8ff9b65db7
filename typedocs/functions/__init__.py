"""Column -> Column building blocks and rule sets."""
