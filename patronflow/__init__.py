"""Analytics for creator-membership platforms on Spark.

Raw tables of creators, patrons, tiers, pledges, transactions, posts and
engagement events are cleaned, classified and turned into a creator-by-month
performance table, with metrics, health rules, reports, data tests and table
layout jobs on top. Every function takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
