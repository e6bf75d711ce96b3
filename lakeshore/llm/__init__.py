"""Operators that prepare LLM training data. No other module depends on this package."""
