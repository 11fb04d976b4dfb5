"""Rejected messages that are repaired and added to the live tables.

The rejected messages stay as they were written.  A second table holds the keys of those
that were repaired, and the two together tell what is still in quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import events as E
from tarmac.session import settled
from tarmac.streaming.queries import read_quarantine
from tarmac.streaming.sinks import LiveTables, _replace_batches, read_written

REPAIRED_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, replay bigint"
#: Stream key of the repaired messages in the live tables.
REPLAY_STREAM = "replay"


def read_waiting(spark: SparkSession, rejected: str | Sequence[str], repaired: str) -> DataFrame:
    """The messages that are still in quarantine, with their reason."""
    return read_quarantine(spark, rejected).join(read_written(spark, repaired, REPAIRED_SCHEMA), E.MESSAGE_KEY, "left_anti")


def replay_rejected(spark: SparkSession, rejected: str | Sequence[str], repaired: str, tables: LiveTables) -> DataFrame:
    """Add the flights of repairable messages to the live tables, take them out of quarantine, and return them.

    A replay writes its rows under its own number and notes that number last.  One that was
    interrupted is not noted, so the next has the same number and replaces its rows.
    """
    last = read_written(spark, repaired, REPAIRED_SCHEMA).agg(F.max("replay")).first()[0]
    number = 0 if last is None else last + 1
    messages = settled(E.repaired_messages(read_waiting(spark, rejected, repaired)))
    if tables.write_micro_batch(messages, number, stream=REPLAY_STREAM)["valid_flights"]:
        _replace_batches(messages.select(*E.MESSAGE_KEY, F.lit(number).cast("bigint").alias("replay")), repaired, ("replay",))
    return E.live_flights(E.decode_events(messages), keep=E.MESSAGE_KEY).select(*E.MESSAGE_KEY, *E.LIVE_COLUMNS)
