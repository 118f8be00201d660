"""Shipping Python code that runs inside Spark tasks.

Grouped pandas functions and the Feather data source run in Python workers on
the executors. Their modules are registered with cloudpickle to travel by
value, so executors need only pandas, NumPy and PyArrow, not this package.
Installing the package on every node works as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value for tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
