"""Close out received purchase-order lines and keep inventory in sync with them, on Spark."""

__version__ = "0.1.0"
