"""Delivery targets for profiles: an external service or a keyed table.

Spark may retry a task, so delivery is at-least-once and a target must upsert by key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronkit.delivery.senders import Sender, accept_profiles, send_batches
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.workspace import COMPACT_PARQUET_OPTIONS, materialize

_RECORD_FIELDS = "profile_key string, payload string, attempt int"


class Target(Protocol):
    """A destination that receives messages and reports which ones it accepted."""

    def send(self, messages: DataFrame) -> DataFrame:
        """Send (`profile_key`, `payload`, `attempt`) rows, adding `ok`, `error` and `sent_at` (UTC).

        Evaluating the result may trigger the sends, so the caller must evaluate it exactly once.
        """


@dataclass(frozen=True)
class ServiceTarget:
    """An external service, called through `sender` by at most `max_parallel` concurrent tasks.

    With `only_profiles`, a payload that is not a JSON object fails without reaching the sender.
    """

    sender: Sender
    max_parallel: int = 16
    only_profiles: bool = False

    def send(self, messages: DataFrame) -> DataFrame:
        repartitioned = messages.repartition(self.max_parallel, "profile_key")
        return _send_messages(repartitioned, self.sender, self.only_profiles)


def _send_messages(
    messages: DataFrame, sender: Sender, only_profiles: bool = False
) -> DataFrame:
    result_fields = StructType.fromDDL(
        "ok boolean, error string, sent_at timestamp_ntz"
    )
    schema = StructType([*messages.schema, *result_fields])
    return messages.mapInArrow(partial(send_batches, sender, only_profiles), schema)


class TableTarget:
    """A table that stores each key's last accepted payload; `sender` decides what is accepted.

    Without `max_parallel`, messages are sent from their existing partitions to avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sender: Sender = accept_profiles,
        max_parallel: int | None = None,
    ):
        self._spark = spark
        self._table = KeyedTable(
            spark, path, "profile_key", options=COMPACT_PARQUET_OPTIONS
        )
        self._sender = sender
        self._max_parallel = max_parallel

    def send(self, messages: DataFrame) -> DataFrame:
        if self._max_parallel:
            messages = messages.repartition(self._max_parallel, "profile_key")
        results = materialize(
            _send_messages(messages, self._sender), **COMPACT_PARQUET_OPTIONS
        )
        self._table.upsert(
            results.where("ok").select("profile_key", "payload", "attempt")
        )
        return results

    def read(self) -> DataFrame:
        """Return one row per `profile_key`, with its `payload` and the successful `attempt`."""
        if not self._table.exists():
            return self._spark.createDataFrame([], _RECORD_FIELDS)
        return self._table.scan()
