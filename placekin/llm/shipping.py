"""Broadcast this library's objects to executors that do not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, which Spark would pickle by name only."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue(bytes):
    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)
