"""Read-only objects that every task of a job uses, such as a vocabulary or an index."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """An object sent once to each executor and unpacked once by each of its Python workers.

    Its class travels along, so executors need not have this package installed. Only for objects whose
    size does not follow the corpus.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> Any:
        # A worker keeps its broadcast variables between tasks, and with them what is unpacked here.
        if not hasattr(self.packed, "unpacked"):
            self.packed.unpacked = pickle.loads(self.packed.value)
        return self.packed.unpacked
