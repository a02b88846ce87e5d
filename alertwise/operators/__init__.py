"""DataFrame -> DataFrame operators: scoring, reports, data-quality checks, anomaly scoring."""
