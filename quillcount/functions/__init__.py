"""Column-level building blocks: text cleaning, tokenizing and glob matching."""
