"""Portable scalar and aggregate functions, all native Spark expressions."""

from wharf.functions.aggregates import any_value, bool_or
from wharf.functions.arrays import array_append, array_concat, array_construct
from wharf.functions.dates import (
    date_trunc, dateadd, datediff, epoch_micros, last_day, timestamp_add,
)

__all__ = [
    "any_value", "bool_or", "array_append", "array_concat", "array_construct",
     "date_trunc", "dateadd", "datediff", "epoch_micros",
    "last_day", "timestamp_add",
    
]
