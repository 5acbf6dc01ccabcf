"""Revenue models, hyperparameter tuning and evaluation."""
