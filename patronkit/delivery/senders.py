"""Delivery code that runs in Python on the executors.

A sender is a callable that takes one `Message` and raises if the target does not accept it. If it
is also a context manager, each task enters it once, so connections should be opened there.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the tasks so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error recorded for a message that fails validation and is never passed to the sender.
INVALID_PAYLOAD_ERROR = "withheld: the payload is not a JSON object"


class Rejected(Exception):
    """Raised when the target rejects a message."""


class Message(NamedTuple):
    """A single delivery attempt for a staged profile."""

    profile_key: str
    payload: str
    attempt: int

    def profile(self) -> dict:
        """Parse the payload, raising `ValueError` if it is not a JSON object."""
        parsed = json.loads(self.payload, parse_constant=_reject_json_constant)
        if not isinstance(parsed, dict):
            raise ValueError("the payload is not a JSON object")
        return parsed


Sender = Callable[[Message], object]


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def send_batches(
    sender: Sender, only_profiles: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send every row and add `ok`, `error` and `sent_at`. Failures are recorded, not raised."""
    with sender if isinstance(sender, AbstractContextManager) else nullcontext():
        for batch in batches:
            timestamps, errors = [], []
            for message in map(
                Message, *(batch[field].to_pylist() for field in Message._fields)
            ):
                timestamps.append(datetime.now(UTC))
                validation_error = only_profiles and _try_send(accept_profiles, message)
                errors.append(
                    INVALID_PAYLOAD_ERROR
                    if validation_error
                    else _try_send(sender, message)
                )
            error_array = pa.array(errors, pa.string())
            yield (
                batch.append_column("ok", error_array.is_null())
                .append_column("error", error_array)
                .append_column("sent_at", pa.array(timestamps, pa.timestamp("us")))
            )


def _try_send(sender: Sender, message: Message) -> str | None:
    try:
        sender(message)
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    return None


def accept_all(message: Message) -> None:
    """Accept every message. Intended for dry runs."""


def accept_profiles(message: Message) -> None:
    """Accept any message whose payload is a JSON object."""
    message.profile()


def make_failing_sender(suffix: str) -> Sender:
    """Create a dry-run sender that simulates a partial outage for keys ending in `suffix`."""

    def send(message: Message) -> None:
        if message.profile_key.endswith(suffix):
            raise Rejected("rehearsed outage")
        message.profile()

    return send


def accept_eventually(message: Message) -> None:
    """Simulate rate limiting in dry runs: a key's last digit is the number of attempts it needs."""
    last_char = message.profile_key[-1:]
    if last_char.isascii() and last_char.isdigit() and message.attempt < int(last_char):
        raise Rejected("rehearsed rate limit")
