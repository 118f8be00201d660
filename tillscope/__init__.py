"""Restaurant point-of-sale analytics on Spark.

Clean till exports into one canonical line table, then compute monthly trends
with significance tests, channel, menu, waiter, city and service analyses,
price tiers, discount effectiveness and a business health summary, for the
whole business or for every branch in one job.
"""

__version__ = "0.1.0"
