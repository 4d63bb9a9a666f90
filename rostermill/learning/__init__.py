"""ML models for cases that fixed rules cannot handle. Each can be saved and reused without retraining."""
