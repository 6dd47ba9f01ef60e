"""Query plan building blocks that let the operators scale to large, skewed data."""
