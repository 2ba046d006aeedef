"""A convolutional toxicity classifier with thresholds calibrated per language."""
