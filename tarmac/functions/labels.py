"""Classification and display labels as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_AIRLINE = "UNKNOWN"

# Live delay categories, checked in this order.
CANCELLED = "Cancelled"
SEVERE = "Severe delay"
DELAYED = "Delayed"
ON_TIME = "On time"

# Gauge colour cuts: a rate at or above a cut belongs to the next band.
DELAY_RATE_CUTS = (20, 30, 40)
CANCELLATION_RATE_CUTS = (10, 30, 50)

# Risk bands of a delay probability: below 0.20 low, below 0.35 moderate.
LOW_RISK_BELOW = 0.20
MODERATE_RISK_BELOW = 0.35


def season(month: Column) -> Column:
    """Meteorological season of a month; anything else, null included, is 'Fall'."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def dep_hour(block: Column) -> Column:
    """Hour of a departure block: first two characters as an integer ('0001-0559' -> 0)."""
    head = F.substring(block, 1, 2)
    return F.when(head.rlike("^[0-9]{2}$"), head.cast("int"))


def route(origin: Column, dest: Column) -> Column:
    """Directed route 'ORIGIN-DEST'; a null side is skipped, both null give ''."""
    return F.concat_ws("-", origin, dest)


def normalize_airline(c: Column) -> Column:
    """Trim spaces; null or blank becomes 'UNKNOWN'; case is kept."""
    trimmed = F.trim(c)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN_AIRLINE)).otherwise(trimmed)


def delay_category(cancelled: Column, dep_delay: Column) -> Column:
    """First match wins: cancelled, >= 60 severe, >= 15 delayed, else on time."""
    return (
        F.when(cancelled == 1, CANCELLED)
        .when(dep_delay >= 60, SEVERE)
        .when(dep_delay >= 15, DELAYED)
        .otherwise(ON_TIME)
    )


def band(rate: Column, cuts: Sequence[float]) -> Column:
    """Index of the band a rate falls in (0..len(cuts)); a cut belongs to the higher band."""
    expr = F.when(rate.isNull(), F.lit(None).cast("int"))
    for i in range(len(cuts), 0, -1):
        expr = expr.when(rate >= cuts[i - 1], i)
    return expr.otherwise(0)


def risk_level(p: Column) -> Column:
    """Risk band of a delay probability."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < LOW_RISK_BELOW, "Low risk")
        .when(p < MODERATE_RISK_BELOW, "Moderate risk")
        .otherwise("High risk")
    )


def code_label(name: Column, code: Column) -> Column:
    """'Name (CODE)'; the name falls back to the code; null code gives null."""
    return F.when(code.isNotNull(), F.concat(F.coalesce(name, code), F.lit(" ("), code, F.lit(")")))


def block_label(block: Column) -> Column:
    """'1800-1859' -> '18:00 to 18:59'."""
    return F.concat(
        F.substring(block, 1, 2), F.lit(":"), F.substring(block, 3, 2), F.lit(" to "),
        F.substring(block, 6, 2), F.lit(":"), F.substring(block, 8, 2),
    )


def hour_label(block: Column) -> Column:
    """'1800-1859' -> '18:00'."""
    return F.concat(F.substring(block, 1, 2), F.lit(":00"))


def date_label(d: Column) -> Column:
    """A date as '01 Jan 2024'."""
    return F.date_format(d, "dd MMM yyyy")
