"""Supplier price-feed catalog and pricing jobs on Spark.

A supplier delivers price feeds: semicolon-separated text lines holding
article records (``A``) and quantity price steps (``Z``). This package turns
the delivered lines into a current catalog (articles and price steps, merged
in feed order), and prices whole catalogs or tables of order lines: tier
selection, supplier discount, overhead, markup, sale price and line totals.

Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
