"""DataFrame operators: snapshots, profiling, imputation, encoding, splitting, quantiles,
lifetime value, evaluation, linear models and record validation."""
