"""Making library Python code available to Python workers.

Pandas functions run in executor-side Python workers,
which may not have this package installed. Modules that define such functions
register themselves here so their functions are pickled by value and travel
with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
