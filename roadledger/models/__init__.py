"""Machine learning models: text classification, product segmentation, failure themes and connector forecasts."""
