"""Make helper modules usable in Python workers without installing the package.

Functions that run inside Spark tasks (``mapInArrow`` bodies and the helpers
they call) are serialized by value, so executors only need PySpark and the
standard scientific stack, not this library.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle

_shipped: set[str] = set()


def ship_by_value(module: ModuleType) -> None:
    """Serialize ``module``'s functions and classes by value when sent to workers."""
    if module.__name__ not in _shipped:
        cloudpickle.register_pickle_by_value(module)
        _shipped.add(module.__name__)
