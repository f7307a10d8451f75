"""Distributed execution strategies: size-checked broadcasts, skew handling and tiled comparisons."""
