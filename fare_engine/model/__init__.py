"""The total-fare model: input features, train/test splits and the random forest."""
