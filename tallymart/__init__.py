"""Business analytics on Spark: ETL jobs, reports and measures for a bank, a gym chain and a trading company."""

__version__ = "0.1.0"
