"""quadrante: panel preparation, repair and forecasting on Spark.

Raw regulator feeds (accounting balances, monthly member counts, entity
registry) become a quarterly panel; panels are repaired per market segment
(missing quarters filled, spikes smoothed, annual totals kept); segment series
are diagnosed, forecast and backtested, many series at once.
"""

__version__ = "0.1.0"
