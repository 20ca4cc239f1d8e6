"""Spark-native cohort analytics for coded perinatal health records.

The package turns packed diagnosis, medication, procedure and observation
code lists into concept-mapped event tables, applies history and exclusion
rules, builds episode-level feature tables and outcomes as of successive
periods, and fits and evaluates lasso and boosted-tree risk models.  Every
step is a lazy Spark DataFrame plan; only model coefficients and small
sufficient statistics ever reach the Spark driver.
"""

__version__ = "0.1.0"
