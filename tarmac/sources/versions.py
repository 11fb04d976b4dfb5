"""Several tables that change together.

Below a folder, ``manifest`` holds one small file per published state: which folders make
up each table.  A state is published by adding its file in one step, so readers see all
tables before or all after it.  Data folders are written first and never changed.

The session catalog has no such step.  Its tables are pointed at the new folders one after
another; if that fails they go back to the old ones, and if the process itself dies,
``show_published`` aligns them with the manifest.

Publish below one folder from one process at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import publish, read_written, schema_ddl

MANIFEST_SCHEMA = "number bigint, tables map<string,array<string>>"


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    newest = read_written(spark, f"{root.rstrip('/')}/manifest", MANIFEST_SCHEMA).orderBy(F.desc("number")).first()
    return (newest.number, dict(newest.tables)) if newest else (-1, {})


def published_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of every table as last published below ``root``."""
    return _newest(spark, root)[1]


def published(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of one table as last published; none if it never was."""
    folders = published_folders(spark, root).get(name)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def commit(spark: SparkSession, root: str, tables: Mapping[str, Sequence[str]]) -> None:
    """Publish these tables' folders in one step; other tables stay as they are."""
    number, before = _newest(spark, root)
    row = (number + 1, before | {name: list(folders) for name, folders in tables.items()})
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/manifest")


def location(spark: SparkSession, name: str) -> str | None:
    """The folder that the catalog table ``name`` shows, if there is such a table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def publish_together(spark: SparkSession, root: str, tables: Mapping[str, Sequence[str]], shown: Sequence[str]) -> None:
    """Publish the tables' folders together; the ``shown`` ones, of one folder each, are catalog tables too."""
    before = {name: location(spark, name) for name in shown}
    changed = []
    try:
        for name in shown:
            changed.append(name)
            show(spark, name, tables[name][0])
        commit(spark, root, tables)
    except BaseException:
        for name in changed:
            if before[name]:
                show(spark, name, before[name])
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise


def show(spark: SparkSession, name: str, folder: str) -> None:
    """Point the catalog table ``name`` at a folder."""
    publish(spark, name, schema_ddl(spark.read.parquet(folder)), folder)


def show_published(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    """Point these catalog tables at what was last published below ``root``."""
    folders = published_folders(spark, root)
    for name in names:
        show(spark, name, folders[name][0])
