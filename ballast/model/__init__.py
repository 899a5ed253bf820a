"""Financial distress classification: features, data splits, candidate models and evaluation."""
