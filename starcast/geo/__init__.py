"""Business locations and derived geographic features."""
