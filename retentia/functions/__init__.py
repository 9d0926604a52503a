"""Column-expression builders (no actions, no UDFs): parsing, features, lifetime value, labels."""
