"""Models of normal activity: baselines, approximations for very large logs, and ML models."""
