"""Column functions: numeric coercion, text tokens, dates and key normalization."""
