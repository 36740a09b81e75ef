"""Model-agnostic prediction error reports."""
