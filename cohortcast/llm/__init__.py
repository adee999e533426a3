"""Text corpus preparation for LLM training. See this package's `README.md` for the operators."""
