"""Rating prediction models, from smoothed means to boosted trees, and hyperparameter tuning."""
