"""Network connection-record jobs: parsing and quarantine, traffic
profiles, feature preparation, k-means model selection and anomaly
detection."""
