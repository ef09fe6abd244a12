"""Ship Python helpers to executors with their code.

Functions used inside pandas UDFs are pickled by value, so executors run them
without ``commitlens`` being installed on every node.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the module's functions by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Shipped modules hold this function among their names.
ship_by_value(__name__)
