"""PySpark pipelines for a beverage retailer's price and sales data."""

__version__ = "0.1.0"
