"""Column-level expressions: tokenizers, value parsing and derived features."""
