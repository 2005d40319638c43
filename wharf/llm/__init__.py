"""Operators that turn raw text and vectors into training data for language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the raw tables.  Functions that run in Python workers are shipped with
the task, so executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
