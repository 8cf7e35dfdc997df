"""Point-of-sale analytics on Spark.

Landed API pages become deduplicated, content-hashed record versions (the raw
store); typed silver views and a star schema of gold tables are derived from
them, with data-quality checks and sales and cash-flow reports on top.
"""

__version__ = "0.1.0"
