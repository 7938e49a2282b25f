"""Partitioned Parquet tables: write, read back, replace, mirror.

Writes rebalance rows by the partition column first (an AQE-aware
``rebalance`` hint), so each date folder gets right-sized files instead of one
small file per task and date. Overwrites are static: the whole destination
is replaced, so dates that vanished from the source leave no folder behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.sources.partitioned import fs_exists

WRITE_MODES = {"error": "errorifexists", "errorifexists": "errorifexists",
               "overwrite": "overwrite", "append": "append"}


class DestinationExists(RuntimeError):
    """Mode ``error`` refuses a destination that already exists."""


def write_partitioned_parquet(df: DataFrame, path: str, mode: str = "error",
                              partition_by: str | list[str] = "game_date") -> None:
    """Write ``df`` as Parquet folders by ``partition_by``.

    ``mode`` is ``error`` (refuse an existing path; nothing is changed),
    ``overwrite`` (replace the whole table) or ``append``. A NULL key goes to
    the default partition and reads back as NULL.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    spark = df.sparkSession
    if WRITE_MODES[mode] == "errorifexists" and fs_exists(spark, path):
        raise DestinationExists(f"destination already exists: {path}")
    (df.hint("rebalance", *cols).write.mode(WRITE_MODES[mode])
       .option("partitionOverwriteMode", "static")
       .partitionBy(*cols).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: str = "game_date") -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (df.hint("rebalance", partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def replace_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or fully replace the catalog table ``name`` with ``df``.

    With ``location`` the table's files live there (an external table on
    shared storage); otherwise in the session's warehouse. Nothing of an
    earlier load survives; other tables are untouched.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize_model(query: DataFrame, name: str, description: str,
                      location: str | None = None) -> DataFrame:
    """Keep a query over named tables as the table ``name``, with its description.

    The table is created if it is missing and replaced whole on each build."""
    replace_table(query, name, location)
    spark = query.sparkSession
    spark.sql(f"COMMENT ON TABLE {name} IS :description", args={"description": description})
    return spark.table(name)


def mirror_dataset(spark: SparkSession, source: str, destination: str,
                   partition_by: str = "game_date",
                   columns: list[str] | None = None) -> None:
    """Publish a copy of a partitioned dataset at ``destination``.

    The destination is replaced whole (static overwrite), so it keeps no file
    or date folder that the source no longer has.
    """
    from arenaflow.sources.partitioned import scan_partitioned_parquet

    data = scan_partitioned_parquet(spark, source, columns=columns)
    write_partitioned_parquet(data, destination, mode="overwrite", partition_by=partition_by)
