"""Data processing operators, implemented as DataFrame transformations."""
