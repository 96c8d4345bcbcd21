"""Fitted models: connection features and k-means anomaly detection,
ALS recommendation.  Fitting and scoring are separate steps; only
model-sized state (vocabularies, statistics, centres, factors) is fitted."""
