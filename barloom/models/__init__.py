"""Direction classifiers and their evaluation."""
