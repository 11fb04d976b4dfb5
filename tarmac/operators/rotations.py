"""Aircraft followed through their day: which departures are late because the aircraft came in late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import iso_date, text_to_double
from tarmac.functions.numbers import full_sum, text_to_int, total

#: Minutes from which a flight counts as late.
LATE = 15
CLOCK_TEXT = r"^[0-9]{4}\z"


def knock_on_delays(raw: DataFrame) -> DataFrame:
    """Per origin: flights, turns after an earlier flight of the same aircraft that day, and late ones among them.

    Cancelled flights and those without an ISO date, a tail number or a four-digit scheduled
    time are left out, and rows that are equal in all columns count once.  The previous
    flight is the latest one scheduled earlier; among several at that time, the one that
    arrived latest counts.  An unknown delay is not late.
    """
    c = F.col
    usable = raw.where(
        iso_date(c("FlightDate")).isNotNull() & (F.coalesce(text_to_int(c("Cancelled")), F.lit(0)) == 0)
        & (F.trim("Tail_Number") != "") & c("CRSDepTime").rlike(CLOCK_TEXT))
    # A digest stands for the whole row, so that repeated rows are found without shuffling all columns.
    # Nulls are written out: a missing value and an empty one are different rows.
    whole_row = F.sha2(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), 256)
    flights = usable.select(
        c("Tail_Number").alias("tail"), c("FlightDate").alias("day"), c("CRSDepTime").cast("int").alias("time"),
        c("Origin").alias("origin"), text_to_double(c("DepDelay")).alias("late_out"),
        text_to_double(c("ArrDelay")).alias("late_in"), whole_row.alias("row"),
    ).dropDuplicates(["tail", "day", "row"])
    earlier = Window.partitionBy("tail", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    turns = flights.withColumn("previous", F.max(F.struct("time", "late_in")).over(earlier))
    late_inbound = F.coalesce(c("previous.late_in") >= LATE, F.lit(False))
    knock_on = late_inbound & F.coalesce(c("late_out") >= LATE, F.lit(False))
    return turns.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"), F.count("previous").alias("turns"),
        F.count_if(late_inbound).alias("late_inbound"), F.count_if(knock_on).alias("knock_on"),
        total(full_sum(F.when(knock_on, F.least("previous.late_in", "late_out")))).alias("knock_on_minutes"))
