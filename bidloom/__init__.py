"""Analytics for sponsored-product advertising exports, built on PySpark."""

__version__ = "0.1.0"
