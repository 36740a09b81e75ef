"""Statistics, folds and matrix views of a ratings table."""
