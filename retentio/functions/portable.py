"""Ship Python helpers used inside tasks by value, so executors need no installed copy of the package."""

from __future__ import annotations

import sys


def pickle_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when they go to Python workers."""
    from pyspark import cloudpickle
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
