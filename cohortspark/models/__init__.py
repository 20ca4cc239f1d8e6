"""Distributed model fitting: L1 logistic paths with cross-validation,
fitted for many study cells at once with data passes on Spark."""
