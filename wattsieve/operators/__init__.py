"""Core analysis operators, implemented as DataFrame transformations."""
