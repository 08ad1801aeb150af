"""tenderlake: procurement-award data engine on Spark.

Landed raw pages and tabular exports go in; typed contract-modification records,
per-contract rollups, vendor-to-company matches, award tables and review candidates
come out. Every operator is a function from DataFrames to a DataFrame.
"""

__all__ = ["schemas"]
