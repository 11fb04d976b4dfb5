"""Adds new monthly flight files to a stored history and brings its marts up to date.

A load reads the new files only.  The marts are additive up to their last step, so the
history keeps their partial sums, and a load adds those of its own rows: its cost follows
the new month, not the years before it.

The facts, the counts per file, the sums and the marts are published together (see
``tarmac.sources.versions``): a load that fails leaves nothing behind that readers see, and
the next one takes its files again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import iso_date
from tarmac.operators.flights import FLIGHT_SCHEMA, RAW_FACT_COLUMNS, clean_flights
from tarmac.operators.metrics import MART_NAMES
from tarmac.plans.history import FACT_SORT, RowCountMismatch, write_marts, write_sums
from tarmac.sources.raw import csv_files, read_large_csv
from tarmac.sources.tables import write_version
from tarmac.sources.versions import publish_together, published, published_folders

COUNTS = "source_file string, raw_rows bigint, fact_rows bigint, rejected_rows bigint"


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file loaded so far."""
    return published(spark, root, "loaded", COUNTS)


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of all files loaded so far."""
    return published(spark, root, "flights", FLIGHT_SCHEMA)


def load_monthly_files(spark: SparkSession, csv_root: str, root: str) -> DataFrame:
    """Add the CSV files below ``csv_root`` that the history in ``root`` lacks, and bring the seven marts up to date.

    A file is known by its path below ``csv_root``; one loaded before is not opened again.
    Repeated rows stay.  Run one load of a history at a time.

    Returns one row per file loaded so far: source_file, raw_rows, fact_rows (those with
    an ISO FlightDate) and rejected_rows (the others).
    """
    tables = published_folders(spark, root)
    new = csv_files(spark, csv_root).join(loaded_files(spark, root), "source_file", "left_anti")
    files = sorted(row.source_file for row in new.collect())
    facts = spark.createDataFrame([], FLIGHT_SCHEMA)
    if files:
        added, counts = add_files(spark, csv_root, root, files)
        tables |= {"flights": [*tables.get("flights", []), added], "loaded": [*tables.get("loaded", []), counts]}
        facts = spark.read.schema(FLIGHT_SCHEMA).parquet(added)
    if files or "mart_sums" not in tables:
        tables["mart_sums"] = [write_sums(facts, root, tables.get("mart_sums", []))]
    marts, _ = write_marts(spark, tables["mart_sums"][0], root)
    publish_together(spark, root, tables | {mart: [path] for mart, path in marts.items()}, MART_NAMES)
    return loaded_files(spark, root)


def add_files(spark: SparkSession, csv_root: str, root: str, files: list[str]) -> tuple[str, str]:
    """Store the fact rows of these files and their counts; returns both folders."""
    # Kept on the executors' disks, so that the text is parsed once for the rows and the counts.
    raw = read_large_csv(spark, csv_root, files).select(*RAW_FACT_COLUMNS, "source_file").persist(StorageLevel.DISK_ONLY)
    try:
        facts = write_version(clean_flights(raw), root, "flights", FACT_SORT)
        found = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw"), F.count(iso_date(F.col("FlightDate"))).alias("dated"))
        counts = dict.fromkeys(files, (0, 0)) | {row.source_file: (row.raw, row.dated) for row in found.collect()}
    finally:
        raw.unpersist()
    stored, dated = spark.read.parquet(facts).count(), sum(dated for _, dated in counts.values())
    if stored != dated:
        raise RowCountMismatch(f"{stored} fact rows were stored, but the files hold {dated}; did a file change while it was read?")
    rows = [(file, raw, dated, raw - dated) for file, (raw, dated) in counts.items()]
    return facts, write_version(spark.createDataFrame(rows, COUNTS).coalesce(1), root, "loaded")
