"""souqlens: retail analytics for an omnichannel retailer, built as Spark DataFrame jobs.

The library loads raw order, product, store, stock and campaign tables, validates and
cleans them with an audit log, conforms them into dashboard tables, and computes the
dashboard's KPIs, trends, rankings, stock positions, price distributions and campaign
scores. It can also generate reproducible raw data with controlled defects at any size.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst can push filters into the scans, prune columns and choose join
strategies. Nothing is collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
