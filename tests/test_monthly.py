"""Loading monthly CSV files into the stored history, at once and one after another."""

from __future__ import annotations

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics as M
from tarmac.operators.flights import enrich_flights
from tarmac.plans.monthly import load_monthly_files, stored_facts
from tarmac.sources.raw import RAW_COLUMNS, csv_files, read_large_csv, read_raw_csv

# Made-up flights; one city name holds a comma, quotes, a backslash and a line break.
FLIGHT = {"Year": "2024", "Month": "1", "DayOfWeek": "5", "FlightDate": "2024-01-05", "Reporting_Airline": "AA", "Origin": "DFW",
          "OriginCityName": 'Dal"las\\,\n TX', "Dest": "LAX", "DepDelay": "12.00", "DepTimeBlk": "1800-1859"}
FILES = {
    "2024/flights 01+%.csv": [FLIGHT, FLIGHT, FLIGHT | {"FlightDate": "1/5/2024 12:00:00 AM"}],
    "2024/flights_02.csv": [FLIGHT | {"FlightDate": "2024-02-05", "Month": "2", "Origin": " sfo"}],
    "2025/none.csv": [],
}
COUNTS = {("2024/flights 01+%.csv", 3, 2, 1), ("2024/flights_02.csv", 1, 1, 0), ("2025/none.csv", 0, 0, 0)}


def write(folder, name):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    with open(folder / name, "w", newline="") as file:
        rows = csv.DictWriter(file, [column for column in RAW_COLUMNS if column != "source_file"], lineterminator="\n")
        rows.writeheader()
        rows.writerows(FILES[name])


def listed(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(scope="module")
def at_once(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("once")
    for name in FILES:
        write(folder / "csv", name)
    return folder, set(listed(load_monthly_files(spark, str(folder / "csv"), str(folder / "history"))))


def test_counts_and_facts(spark, at_once):
    folder, counts = at_once
    assert counts == COUNTS
    facts = stored_facts(spark, str(folder / "history"))
    assert sorted(row.Origin for row in facts.collect()) == [" sfo", "DFW", "DFW"]
    assert {row.OriginCityName for row in facts.collect()} == {FLIGHT["OriginCityName"]}


def test_month_by_month_equals_at_once(spark, at_once, tmp_path):
    history = str(tmp_path / "history")
    for name in FILES:
        write(tmp_path / "csv", name)
        counts = listed(load_monthly_files(spark, str(tmp_path / "csv"), history))
    assert set(counts) == COUNTS and len(counts) == 3
    before = listed(stored_facts(spark, history))
    assert listed(load_monthly_files(spark, str(tmp_path / "csv"), history)) == counts
    assert listed(stored_facts(spark, history)) == before == listed(stored_facts(spark, str(at_once[0] / "history")))
    for mart in ("agg_airport", "agg_month"):
        assert listed(spark.table(mart)) == listed(getattr(M, mart)(enrich_flights(stored_facts(spark, history))))


def test_folder_without_files(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    assert csv_files(spark, str(tmp_path / "csv")).count() == 0
    assert load_monthly_files(spark, str(tmp_path / "csv"), str(tmp_path / "history")).count() == 0
    assert spark.table("agg_delay_cause").count() == 5


def test_only_files_with_line_breaks_in_values_are_read_by_one_task(spark, tmp_path):
    # Made-up values; the second file has a line break in one, the third an unbalanced quote.
    rows = {"a b.csv": ['"Dallas, TX"', '"a ""hub"""', "", '""'], "b.csv": ['"two\nlines"', "x"], "c+1.csv": ['5" pipe', "y"]}
    for name, values in rows.items():
        (tmp_path / name).write_text("FlightDate,City\n" + "".join(f"{n},{values[n % len(values)]}\n" for n in range(1000)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_large_csv(spark, str(tmp_path), list(rows))
        tasks = Counter(row.source_file for row in read.select("source_file", F.spark_partition_id()).distinct().collect())
        assert tasks["a b.csv"] > 1 and tasks["b.csv"] == tasks["c+1.csv"] == 1
        assert sorted(map(str, read.collect())) == sorted(map(str, read_raw_csv(spark, str(tmp_path)).collect()))
        assert read.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
