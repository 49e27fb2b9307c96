"""Make pandas UDFs independent of the package being installed on executors.

Functions of a module registered here are pickled by value, so Python workers
need not import this package (it may still be shipped with ``--py-files``).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
