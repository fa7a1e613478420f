"""Build the JSON report, human-readable listing and dashboard metrics from findings."""
