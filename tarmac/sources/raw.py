"""Raw on-time flight files: every column read as text."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the raw monthly files, in file order (BTS on-time layout plus the
# file each row came from).
RAW_COLUMNS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate", "Reporting_Airline",
    "DOT_ID_Reporting_Airline", "IATA_CODE_Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "OriginAirportID", "Origin", "OriginCityName", "OriginState",
    "OriginStateName", "DestAirportID", "Dest", "DestCityName", "DestState", "DestStateName",
    "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups",
    "DepTimeBlk", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay",
    "ArrDelayMinutes", "ArrDel15", "ArrTimeBlk", "Cancelled", "CancellationCode", "Diverted",
    "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Flights", "Distance", "DistanceGroup",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "DivAirportLandings", "source_file",
]

# Columns shown by the raw-file preview.
PREVIEW_COLUMNS = ["FlightDate", "Reporting_Airline", "Origin", "Dest", "DepDelay", "Cancelled"]


_VALUE = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
#: A line of CSV that ends where its last value ends; a value with a line break has none.
WHOLE_LINE = rf"^(?!\s+\z){_VALUE}(?:,{_VALUE})*+\r?\z"


def below(root: str, path: Column) -> Column:
    """The part of a file's path that follows ``root``."""
    return F.regexp_extract(path, f"(?s){re.escape(root.rstrip('/').removeprefix('file:') + '/')}(.*)$", 1)


def file_below(root: str) -> Column:
    """The path, relative to ``root``, of the file that a row was read from."""
    # The metadata column holds the path as a URL, in which a plus sign stands for itself.
    return below(root, F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def named_files(root: str, names: list[str]) -> list[str]:
    """Paths of files below ``root`` for a reader, which would take some characters for patterns."""
    return [f"{root.rstrip('/')}/" + re.sub(r"([\\*?{}\[\]])", r"\\\1", name) for name in names]


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    """``source_file``, the path relative to ``root``, of every ``*.csv`` below it; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(root)
    return files.select(below(root, F.col("path")).alias("source_file"))


def read_raw_csv(spark: SparkSession, root: str, file: str | list[str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Header CSV files as text rows: the named ones, or every ``*.csv`` below ``root``.

    Every column stays a string.  ``enforceSchema`` is off so a file whose
    header order differs from the others is an error instead of silently
    swapped values.  ``source_file`` is the path relative to ``root``.
    Quoted values may hold commas, doubled quotes and line breaks.  For the
    latter each file is read by one task; without ``line_breaks`` large files
    are split.  Raises ``FileNotFoundError`` when nothing matches.
    """
    reader = spark.read.options(header=True, enforceSchema=False, inferSchema=False, escape='"', multiLine=line_breaks)
    if file:
        path = named_files(root, [file] if isinstance(file, str) else file)
    else:
        reader, path = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"), root
    try:
        df = reader.csv(path)
    except AnalysisException as exc:  # the reader raises on a missing path
        raise FileNotFoundError(f"no flight file matches {path}") from exc
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", file_below(root))
    return df


def read_large_csv(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """The rows of ``read_raw_csv`` for the named files, with large files split among tasks.

    Only a file in which a value holds a line break, or whose quotes leave that open, is read
    by one task.  Finding those takes one more pass over the lines.
    """
    lines = spark.read.text(named_files(root, files), lineSep="\n")
    found = lines.where(~F.col("value").rlike(WHOLE_LINE)).select(file_below(root).alias("file")).distinct().collect()
    broken = {row.file for row in found}
    groups = [([file for file in files if (file in broken) == breaks], breaks) for breaks in (False, True)]
    parts = [read_raw_csv(spark, root, names, line_breaks=breaks) for names, breaks in groups if names]
    if any(part.columns != parts[0].columns for part in parts):
        raise ValueError(f"the flight files below {root} have different headers")
    return reduce(DataFrame.union, parts)


def select_raw(raw: DataFrame) -> DataFrame:
    """The raw columns by name, in file order, all as text."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def read_flight_file(raw: DataFrame, file: str | None) -> DataFrame:
    """Raw rows of one monthly file (exact ``source_file`` match) or of all files.

    The match is a filter on ``source_file`` that reaches the scan; an empty
    result raises ``FileNotFoundError``.  The emptiness check reads at most one
    row.
    """
    rows = select_raw(raw)
    if file is not None:
        rows = rows.where(F.col("source_file") == F.lit(file))
    if not rows.take(1):
        raise FileNotFoundError(f"no flight file matches {file!r}")
    return rows


def profile_raw(raw: DataFrame) -> DataFrame:
    """One row: number of raw columns and number of raw rows (every row counted)."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(len(raw.columns)).cast("int").alias("n_columns"), F.col("n_rows").cast("long")
    )


def preview_raw(raw: DataFrame, n: int = 5) -> DataFrame:
    """A short preview of six named raw columns as text."""
    return raw.select(*[F.col(c).cast("string") for c in PREVIEW_COLUMNS]).limit(n)
