"""Raw on-time rows -> typed fact rows -> enriched analysis rows.

``clean_flights`` is a single projection plus one filter, so Spark fuses it
with the scan: only the 27 needed raw columns are read and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import dep_hour, finite_or_null, iso_date, route, season
from tarmac.functions.numbers import finite_int, parse_decimal

# The typed fact table, in stored column order, with the raw column each is read from.
INT_COLUMNS = {
    "Year": "Year", "Quarter": "Quarter", "Month": "Month",
    "DayOfMonth": "DayofMonth", "DayOfWeek": "DayOfWeek",
}
TEXT_COLUMNS_A = ["Reporting_Airline", "Origin", "OriginCityName", "OriginState",
                  "Dest", "DestCityName", "DestState", "DepTimeBlk"]
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

FLIGHT_SCHEMA = (
    "Year int, Quarter int, Month int, DayOfMonth int, DayOfWeek int, FlightDate date, "
    "Reporting_Airline string, Origin string, OriginCityName string, OriginState string, "
    "Dest string, DestCityName string, DestState string, DepTimeBlk string, "
    "DepDelay double, DepDel15 double, ArrDelay double, ArrDel15 double, "
    "Cancelled int, CancellationCode string, Diverted int, Distance double, "
    "CarrierDelay double, WeatherDelay double, NASDelay double, SecurityDelay double, LateAircraftDelay double"
)
FLIGHT_COLUMNS = [f.strip().split(" ")[0] for f in FLIGHT_SCHEMA.split(",")]

#: The raw columns that the fact table is made of.
RAW_FACT_COLUMNS = [*INT_COLUMNS.values(), *FLIGHT_COLUMNS[len(INT_COLUMNS):]]


def clean_flights(raw: DataFrame) -> DataFrame:
    """Typed fact rows from raw text rows (every raw column a string).

    Columns are picked by name.  Calendar parts and flags are decimal text
    truncated to int; measures are decimal text read as double; bad text is
    null.  Null Cancelled/Diverted become 0 and a null CancellationCode ''.
    Text columns are copied exactly.  Rows without an ISO FlightDate are
    dropped; repeated rows are kept.
    """
    c = F.col
    ints = list(INT_COLUMNS.items()) + [("Cancelled", "Cancelled"), ("Diverted", "Diverted")]
    doubles = ["DepDelay", "DepDel15", "ArrDelay", "ArrDel15", "Distance"] + CAUSE_COLUMNS
    # Stage 1: parse every numeric text once.
    parsed = raw.select(
        *[parse_decimal(c(src)).alias(f"_n_{dst}") for dst, src in ints],
        *[parse_decimal(c(name)).alias(f"_n_{name}") for name in doubles],
        iso_date(c("FlightDate")).alias("FlightDate"),
        *[c(name) for name in TEXT_COLUMNS_A], c("CancellationCode"),
    ).where(c("FlightDate").isNotNull())
    # Stage 2: finite check, truncation and defaults, in stored column order.
    out = [finite_int(c(f"_n_{dst}")).alias(dst) for dst in INT_COLUMNS]
    out += [c("FlightDate")] + [c(name) for name in TEXT_COLUMNS_A]
    out += [finite_or_null(c(f"_n_{name}")).alias(name) for name in ["DepDelay", "DepDel15", "ArrDelay", "ArrDel15"]]
    out += [
        F.coalesce(finite_int(c("_n_Cancelled")), F.lit(0)).alias("Cancelled"),
        F.coalesce(c("CancellationCode"), F.lit("")).alias("CancellationCode"),
        F.coalesce(finite_int(c("_n_Diverted")), F.lit(0)).alias("Diverted"),
        finite_or_null(c("_n_Distance")).alias("Distance"),
    ]
    out += [finite_or_null(c(f"_n_{name}")).alias(name) for name in CAUSE_COLUMNS]
    return parsed.select(*out)


ENRICHED_KEEP = ["Year", "Month", "DayOfWeek", "Reporting_Airline", "Origin", "OriginCityName",
                 "OriginState", "Dest", "DepTimeBlk", "DepDelay", "DepDel15", "ArrDelay",
                 "Cancelled", "Diverted"] + CAUSE_COLUMNS


def enrich_flights(flights: DataFrame) -> DataFrame:
    """Analysis columns of each fact row: flags, departure hour, route and season."""
    c = F.col
    return flights.select(
        *ENRICHED_KEEP,
        F.when(c("DepDel15") == 1, 1).otherwise(0).alias("is_delayed"),
        F.when((c("Cancelled") == 0) & (c("Diverted") == 0), 1).otherwise(0).alias("is_operated"),
        dep_hour(c("DepTimeBlk")).alias("dep_hour"),
        route(c("Origin"), c("Dest")).alias("route"),
        season(c("Month")).alias("season"),
    )
