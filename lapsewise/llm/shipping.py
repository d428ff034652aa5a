"""Broadcast an object of bounded size, such as a model or tokenizer, once to every executor."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object together with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value. By default, Spark would pickle the value's class by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Any, ...]:
        return pickle.loads, (self._pickled,)
