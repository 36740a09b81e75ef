"""Similar businesses and per-user recommendations."""
