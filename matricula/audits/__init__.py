"""Data quality checks on extracts, labels and features, to run before using a training table."""
