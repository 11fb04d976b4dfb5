"""Structured Streaming queries over the flight-event topic.

* ``start_live_stream`` -- decode, validate and fan each micro-batch out to the
  live tables (``foreachBatch``), resuming from checkpointed offsets.
* ``start_volume_stream`` -- ten-second event volume, updated incrementally.
* ``start_quarantine_stream`` -- rejected messages, kept with the reason; ``start_quarantine_streams`` shares the work out.
* ``start_single_event_stream`` -- live rows in which an event stands once, however often it is delivered.
* ``start_alert_stream`` -- after every batch, the alert evaluations of every tick
  the batch could change.

Late rows are never dropped: the aggregations run without a watermark.  Every sink keys its output by the micro-batch
id and replaces that key on a retry, so a restart neither loses nor repeats
rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from tarmac.operators import events as E

DEFAULT_TRIGGER = "5 seconds"
#: Shuffle and state partitions of a new stream, at most.  Every one costs time in every micro-batch, however few rows it gets.
PARTITIONS = 4

VOLUME_SCHEMA = "window_start timestamp, window_end timestamp, flights bigint, batch bigint"
EVALUATION_SCHEMA = "tick timestamp, delay_rate double, state string, batch bigint"


def _start(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a stream, which keeps the session's settings of this moment; a restarted one has the partitions of its checkpoint."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, usual)


def _live(messages: DataFrame) -> DataFrame:
    return E.live_flights(E.decode_events(messages, keep=[]))


# -- rejected messages ---------------------------------------------------------

REJECTED_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, ingest_time timestamp, value binary, "
                   "reason string")


def start_quarantine_stream(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append every message that the live stream rejects to the Parquet table ``out``, each exactly once."""
    writer = E.rejected_messages(messages).writeStream.format("parquet").option("path", out)
    return _start(writer, messages.sparkSession, checkpoint, trigger)


def start_quarantine_streams(shares: Sequence[DataFrame], out: str, checkpoint: str,
                             trigger: str | None = DEFAULT_TRIGGER) -> dict[str, StreamingQuery]:
    """Look for rejected messages in several shares of a topic side by side; returns the stream of each folder below ``out``.

    A stream takes one batch after another, and most of a small batch's time is not spent on
    its messages.  Start the shares of a topic in the same order each time, as a share's place
    tells its folder and checkpoint.
    """
    return {f"{out}/{n}": start_quarantine_stream(messages, f"{out}/{n}", f"{checkpoint}/{n}", trigger)
            for n, messages in enumerate(shares)}


# -- every event once ----------------------------------------------------------


# -- ten-second volume ---------------------------------------------------------


# -- delay alert ---------------------------------------------------------------


def run_to_end(query: StreamingQuery, timeout: dt.timedelta | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(None if timeout is None else timeout.total_seconds())
    if query.exception() is not None:
        raise query.exception()
