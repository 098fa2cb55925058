"""Preparing text for language-model training, as distributed Spark jobs.

Each module holds one operator: a DataFrame in, a DataFrame out. ``jobs``
binds the operators to the tables of a folder.

Functions that run in Python workers are sent to the executors by value, so
the package need not be installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
