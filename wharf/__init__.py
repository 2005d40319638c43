"""wharf: warehouse ELT on Spark.

Loads CSV drops into typed keyed tables, materializes models as tables or
views, applies incremental upserts with schema evolution, keeps type-2
history (snapshots), runs data-quality tests and table comparisons, and
offers a portable set of string, date, array and cast functions.  Every job
is a DataFrame plan that Catalyst optimizes and Spark runs in parallel.
"""

__version__ = "0.1.0"
