"""Data quality checks for the source tables and the features built from them."""
