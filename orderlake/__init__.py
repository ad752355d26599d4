"""orderlake: cleaning, validation and analytics of retail order data on Spark.

The library reads the raw customer, product, order and order-line tables of an
online shop exactly as they land (untyped text), repairs and validates them,
and computes revenue, customer, product and period analyses over the cleaned
tables. Every operator is a function from DataFrames to a DataFrame built from
Spark built-ins, so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["schema"]
