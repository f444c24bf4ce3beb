"""Affiliate-marketing analytics on Spark.

The package rolls up clicks, spend and transactions into daily publisher tables,
classifies business (B2C) sellers against a point-in-time segment history,
restates trailing date windows to absorb late data, checks source freshness,
and ranks the leading publishers of each programme and market by quarter.

Every operator is a function from DataFrames to a DataFrame, planned by Catalyst.
Only the jobs in :mod:`topline.plans` and :mod:`topline.streaming` write anything.
"""

__version__ = "0.1.0"
