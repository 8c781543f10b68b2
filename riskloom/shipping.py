"""Broadcast fitted objects to the executors once instead of serializing them with every task."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, SparkContext, cloudpickle

MAX_SHIPPED_BYTES = 1 << 30


class _PickledByValue:
    """Unpickles to the wrapped object. A plain broadcast pickles classes by reference, and executors may lack them."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_fitted(obj: Any) -> Broadcast:
    """Broadcast an object after checking its serialized size. Workers cache its `value` across tasks."""
    if len(pickled := cloudpickle.dumps(obj)) > MAX_SHIPPED_BYTES:
        raise ValueError(
            f"The fitted objects take {len(pickled):,} bytes, too much to send to every executor."
        )
    return SparkContext.getOrCreate().broadcast(_PickledByValue(pickled))
