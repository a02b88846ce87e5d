"""Column-expression building blocks: rules, coercions, CSV line parsing, labels."""
