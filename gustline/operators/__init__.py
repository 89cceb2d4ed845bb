"""DataFrame transformations: cleaning, validation, reports, summaries and anomaly detection."""
