"""Ship Python helpers to executors by value.

Modules that define pandas UDFs or functions for ``mapInPandas`` /
``applyInPandas`` register themselves here, so executors run them without
the package being installed on every node.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
