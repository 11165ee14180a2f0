"""Subscription and churn analytics on Spark.

The package turns raw payment events, member profiles and daily listening
counters of a subscription service into effective subscription periods,
churn labels, feature tables and evaluated churn models.  Every operator is a
function from DataFrame to DataFrame; the jobs in :mod:`tenurekit.plans`
compose them into lazy Spark plans over a folder of input tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
