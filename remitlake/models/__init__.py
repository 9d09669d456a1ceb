"""Machine learning models for fraud scoring and sender segmentation."""
