"""Machine learning: feature preparation, model training, persistence and evaluation."""
