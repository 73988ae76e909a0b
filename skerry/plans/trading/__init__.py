"""Trading features and classifiers for predicting next-day price direction."""
