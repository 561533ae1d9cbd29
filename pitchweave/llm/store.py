"""Intermediate tables in the shared folder, which outlive the executor that wrote them, and objects for all tasks."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from pitchweave.sources.tables import saved


def shared(spark: SparkSession, value: Any) -> Broadcast:
    """Send ``value`` to all tasks together with its class, which executors need not have. Read it with ``received``."""
    return spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})


def received(sent: Broadcast) -> Any:
    """What ``shared`` sent. A worker unpacks it once and keeps it, with what it has learned, for later tasks."""
    held = sent.value
    if "packed" in held:
        held["value"] = pickle.loads(held.pop("packed"))
    return held["value"]


__all__ = ["received", "saved", "shared"]
