"""History jobs: raw monthly files -> fact table -> seven marts.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the
input tables as Parquet (``flight_records``, ``carriers``), and returns a
DataFrame.  Jobs that publish tables write them below the shared folder named
by ``spark.checkpoint.dir`` (see ``tarmac.session``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import code_label
from tarmac.operators import metrics as M
from tarmac.operators.flights import FLIGHT_SCHEMA, clean_flights
from tarmac.operators.flights import enrich_flights as _enrich
from tarmac.operators.joins import join_dimension
from tarmac.operators.rotations import knock_on_delays as _knock_on
from tarmac.operators.value_audit import audit_values
from tarmac.session import run_dir
from tarmac.sources import raw as R
from tarmac.sources.tables import publish, read_table, write_version
from tarmac.sources.versions import publish_together

# Sort key of the stored fact table.
FACT_SORT = ["FlightDate", "Origin", "Reporting_Airline"]
# Row count of the full two-year history the gate checks by default.
DEFAULT_EXPECTED_ROWS = 14_080_680


def raw_flights(spark: SparkSession, data_dir: str, csv: bool = False) -> DataFrame:
    """Raw rows of the stored table, or of the CSV files below ``data_dir``."""
    return R.read_raw_csv(spark, data_dir) if csv else read_table(spark, data_dir, "flight_records")


def fact_rows(spark: SparkSession, data_dir: str, csv: bool = False) -> DataFrame:
    """Typed fact rows of the raw flight records (not stored)."""
    return clean_flights(raw_flights(spark, data_dir, csv))


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich(fact_rows(spark, data_dir))


# -- raw-file jobs ---------------------------------------------------------

def profile_raw(spark: SparkSession, data_dir: str, show_preview: bool = True) -> DataFrame:
    """Column and row count of the raw files; also prints a five-row preview of six columns."""
    raw = raw_flights(spark, data_dir)
    if show_preview:
        R.preview_raw(raw).show(truncate=False)
    return R.profile_raw(raw)


def preview_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw rows of six named columns, as text."""
    return R.preview_raw(raw_flights(spark, data_dir))


def read_flight_file(spark: SparkSession, data_dir: str, file: str | None = None) -> DataFrame:
    """Raw rows of one monthly file, or all rows when ``file`` is None."""
    return R.read_flight_file(raw_flights(spark, data_dir), file)


# -- fact rows and metrics -------------------------------------------------

def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_rows(spark, data_dir)


def flight_metrics(spark: SparkSession, data_dir: str, keys=("Reporting_Airline", "Origin")) -> DataFrame:
    return M.flight_metrics(enriched_rows(spark, data_dir), list(keys))


def agg_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_airline(enriched_rows(spark, data_dir))


def agg_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_airport(enriched_rows(spark, data_dir))


def agg_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_hour(enriched_rows(spark, data_dir))


def agg_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_month(enriched_rows(spark, data_dir))


def agg_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_dayofweek(enriched_rows(spark, data_dir))


def agg_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_route(enriched_rows(spark, data_dir))


def agg_delay_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.agg_delay_cause(fact_rows(spark, data_dir))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, how many departures are late because the aircraft came in late."""
    return _knock_on(raw_flights(spark, data_dir))


def audit_history_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file and typed column, the values that the fact load would lose."""
    return audit_values(raw_flights(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline metrics with the carrier's display name.

    The carrier dictionary is joined to the aggregated airline rows (broadcast
    when small), so the join never touches flight rows.
    """
    carriers = read_table(spark, data_dir, "carriers")
    return label_airlines(agg_airline(spark, data_dir), carriers, "airline")


def label_airlines(df: DataFrame, carriers: DataFrame, code_col: str) -> DataFrame:
    """Add ``name`` (carrier name, else the code) and ``label`` ('Name (CODE)') after ``code_col``."""
    names = carriers.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    joined = join_dimension(df, names, df[code_col] == names["_code"])
    name = F.when(F.col(code_col).isNotNull(), F.coalesce(F.col("_name"), F.col(code_col)))
    out = []
    for col in df.columns:
        out.append(F.col(col))
        if col == code_col:
            out += [name.alias("name"), code_label(F.col("_name"), F.col(code_col)).alias("label")]
    return joined.select(*out)


# -- publishing jobs -------------------------------------------------------

def _stage_fact(spark: SparkSession, data_dir: str, root: str, csv: bool) -> str:
    """Write the fact rows in order.  They are stored once before, as sorting reads its input twice and the raw text is slow to parse."""
    parsed = write_version(fact_rows(spark, data_dir, csv), root, "_parsed")
    return write_version(spark.read.parquet(parsed), root, "flights", FACT_SORT, global_sort=True)


def load_flight_history(spark: SparkSession, data_dir: str, table: str = "flights",
                        root: str | None = None, csv: bool = False) -> DataFrame:
    """Clean the raw files into the fact table ``table``, replacing its contents.

    With ``csv``, ``data_dir`` is a folder of monthly CSV files.

    The new rows are written sorted by FlightDate, Origin, Reporting_Airline
    into a fresh version folder; the table is then pointed at it, so a rerun
    replaces rather than duplicates.
    """
    root = root or run_dir(spark, "history")
    path = _stage_fact(spark, data_dir, root, csv)
    publish(spark, table, FLIGHT_SCHEMA, path)
    return spark.table(table)


def check_row_count(spark: SparkSession, data_dir: str, expected: int = DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """One row: actual fact rows, the expected count, and whether they are equal."""
    return _count_check(fact_rows(spark, data_dir), expected)


def _count_check(facts: DataFrame, expected: int) -> DataFrame:
    return facts.agg(F.count(F.lit(1)).alias("actual")).select(
        F.col("actual").cast("long"), F.lit(expected).cast("long").alias("expected"),
        (F.col("actual") == F.lit(expected)).alias("ok"),
    )


def write_sums(facts: DataFrame, root: str, earlier: Sequence[str] = ()) -> str:
    """Store the partial sums that all seven marts are made of; return their folder.

    The sums come from one read of ``facts``, and those in the ``earlier`` folders are added.
    """
    sums = M.all_marts(_enrich(facts))
    if earlier:
        # The stored sums have the columns of the new ones.
        sums = M.merged_marts(sums.unionByName(facts.sparkSession.read.schema(sums.schema).parquet(*earlier)))
    return write_version(sums, root, "mart_sums")


def write_marts(spark: SparkSession, sums: str, root: str) -> tuple[dict[str, str], dict[str, int]]:
    """Write the seven marts from stored partial sums; returns their paths and row counts."""
    cut = spark.read.parquet(sums)
    empty = cut.isEmpty()

    def write(mart: str) -> str:
        # The causes are listed even for an empty history.
        causes = mart == "agg_delay_cause" and empty
        return write_version(M.agg_delay_cause(spark.createDataFrame([], FLIGHT_SCHEMA)) if causes else M.mart_from_all(cut, mart), root, mart)

    # The seven writes are independent small jobs; submitting them together
    # overlaps their scheduling instead of running them one after another.
    with ThreadPoolExecutor(max_workers=len(M.MART_NAMES)) as pool:
        futures = {mart: pool.submit(write, mart) for mart in M.MART_NAMES}
        counts = dict.fromkeys(M.MART_NAMES, 0) | {"agg_delay_cause": len(M.CAUSES)}
        counts |= {r.mart: r.rows for r in M.mart_row_counts(cut).collect()}
        paths = {mart: future.result() for mart, future in futures.items()}
    return paths, counts


def _write_marts(spark: SparkSession, facts: DataFrame, root: str) -> tuple[dict[str, str], dict[str, int]]:
    """Write the seven marts of these fact rows; returns their paths and row counts."""
    return write_marts(spark, write_sums(facts, root), root)


def build_marts(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Read the fact rows once and replace the seven mart tables.

    With ``table``, the facts are those of that stored table; else they are cleaned from the raw rows.

    Returns one row per mart with its row count.
    """
    facts = spark.table(table) if table else fact_rows(spark, data_dir)
    counts = replace_marts(spark, facts, root or run_dir(spark, "marts"))
    return spark.createDataFrame([(m, counts[m]) for m in M.MART_NAMES], "mart string, rows bigint")


def replace_marts(spark: SparkSession, facts: DataFrame, root: str) -> dict[str, int]:
    """Write the seven marts of these fact rows below ``root``, then publish them together; returns their row counts."""
    paths, counts = _write_marts(spark, facts, root)
    publish_together(spark, root, {mart: [path] for mart, path in paths.items()}, M.MART_NAMES)
    return counts


class RowCountMismatch(RuntimeError):
    """The staged fact table does not hold the expected number of rows."""


def refresh_history(spark: SparkSession, data_dir: str, expected_rows: int | None = None,
                    root: str | None = None, csv: bool = False) -> DataFrame:
    """Clean, stage, gate on the row count, then publish the fact table and marts.

    With ``csv``, ``data_dir`` is a folder of monthly CSV files.

    The fact rows are staged in a new version folder first.  Their count is
    compared with ``expected_rows`` (by default the number of dated raw rows as
    the cleaning sees them, which catches a bad write but not a bad parse; give
    an independent count in production).  On a mismatch
    ``RowCountMismatch`` is raised and no published table changes; otherwise
    the seven marts are built from the staged rows and all eight tables are
    published together (see ``tarmac.sources.versions``).  Returns (table_name, rows) per table.
    """
    root = root or run_dir(spark, "refresh")
    fact_path = _stage_fact(spark, data_dir, root, csv)
    staged = spark.read.parquet(fact_path)
    if expected_rows is None:
        expected_rows = fact_rows(spark, data_dir, csv).count()
    actual = staged.count()
    if actual != expected_rows:
        raise RowCountMismatch(f"fact table has {actual} rows, expected {expected_rows}")
    mart_paths, counts = _write_marts(spark, staged, root)
    folders = {"flights": [fact_path]} | {mart: [path] for mart, path in mart_paths.items()}
    publish_together(spark, root, folders, list(folders))
    rows = [("flights", actual)] + [(m, counts[m]) for m in M.MART_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
