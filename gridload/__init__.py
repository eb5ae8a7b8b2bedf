"""gridload: Spark-native incremental loading, billing and data-quality jobs
for utility customer, account and meter-usage data.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in functions, so Catalyst plans, prunes and pushes filters down, and the
work runs on the executors. Business dates (``as_of``), load times and run ids
are always arguments, never clock reads, so every job is repeatable.
"""

__version__ = "0.1.0"
