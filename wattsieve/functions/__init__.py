"""General-purpose column expressions and DataFrame utilities with little meter-specific logic."""
