"""What cleaning would lose of each monthly flight file.

Every audited value becomes one row, and rows are counted in two steps: first per
distinct unreadable text, which combines before the shuffle however many rows one file
has, then per file and column, where the smallest of those texts is the example.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import finite_or_null, iso_date
from tarmac.functions.numbers import parse_decimal
from tarmac.operators.flights import CAUSE_COLUMNS, INT_COLUMNS

#: The typed columns of the fact table with the raw column each is read from, by type.
AUDITED = {
    "date": {"FlightDate": "FlightDate"},
    "int": INT_COLUMNS | {"Cancelled": "Cancelled", "Diverted": "Diverted"},
    "double": {name: name for name in ["DepDelay", "DepDel15", "ArrDelay", "ArrDel15", "Distance", *CAUSE_COLUMNS]},
}


def audit_values(raw: DataFrame) -> DataFrame:
    """Missing, unreadable and truncated values per file and typed column, with the smallest unreadable text.

    A value is missing if it is null, empty or only spaces, and unreadable if cleaning turns
    any other text into null.  Whole numbers that lose a fraction are truncated.
    """
    c = F.col
    values = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), c(source).alias("text"))
              for kind, columns in AUDITED.items() for name, source in columns.items()]
    parsed = raw.select("source_file", F.inline(F.array(*values))).select(
        "*", F.when(c("kind") != "date", parse_decimal(c("text"))).alias("number"))
    whole = finite_or_null(c("number")).try_cast("int")
    readable = (F.when(c("kind") == "date", iso_date(c("text")).isNotNull())
                .when(c("kind") == "int", whole.isNotNull())
                .otherwise(finite_or_null(c("number")).isNotNull()))
    missing = F.coalesce(F.trim("text") == "", F.lit(True))
    judged = parsed.select(
        "source_file", "column_name", missing.alias("missing"),
        F.when(~missing & ~readable, c("text")).alias("unreadable"),
        F.coalesce((c("kind") == "int") & (c("number") != whole), F.lit(False)).alias("truncated"))
    counted = judged.groupBy("source_file", "column_name", "unreadable").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("missing"), F.count_if("truncated").alias("truncated"))
    return counted.groupBy("source_file", "column_name").agg(
        F.sum("rows").alias("file_rows"), F.sum("missing").alias("missing"),
        F.sum(F.when(c("unreadable").isNotNull(), c("rows")).otherwise(0)).alias("unreadable"),
        F.sum("truncated").alias("truncated"), F.min("unreadable").alias("example"))
