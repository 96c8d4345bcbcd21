"""Rating-analysis jobs: lookups, per-user and per-title summaries, data
quality, latest-rating merges and ALS recommendation."""
