"""spendlens: contract-spending analytics on Spark.

Loads contract-action archives idempotently, keeps the latest copy of each action,
attributes it to the company that owned the supplier on the action date, builds a
star schema, and derives trailing 12-month concentration, competition, modification,
schedule and price indicators, risk scores, report extracts, measures and data checks.
"""

__version__ = "0.1.0"
