"""Data-quality checks and profiles. Each returns a DataFrame report, so it can be
stored and compared; ``assert_*`` wrappers raise on a failed report."""
