"""Account export jobs: deduplication, latest-version merges and state totals."""
