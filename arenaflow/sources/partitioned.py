"""Reading partitioned Parquet folders back as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class NoDataFiles(RuntimeError):
    """A table folder without any data file is an error, not an empty table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def count_data_files(spark: SparkSession, folder: str) -> int:
    """The number of visible files directly in ``folder``; 0 if it doesn't exist."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return 0
    return sum(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds at least one visible data file below it.

    Marker files (``_SUCCESS``) and hidden files (``.crc``, ``_temporary``)
    do not count.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def scan_partitioned_parquet(spark: SparkSession, root: str, glob: str | None = None,
                             columns: list[str] | None = None) -> DataFrame:
    """Read a table written in partition folders such as ``game_date=<d>/``.

    The partition column is recovered from the folder names. With ``glob``
    (for example ``"game_date=*"``) only matching folders are read, and the
    root is passed as ``basePath`` so the partition column is still
    recovered. ``columns`` restores a column order (the partition column
    otherwise comes last). Fails when the root has no data files.
    """
    if not has_data_files(spark, root):
        raise NoDataFiles(f"no data files under {root}")
    reader = spark.read.option("basePath", root) if glob else spark.read
    df = reader.parquet(f"{root.rstrip('/')}/{glob}" if glob else root)
    return df.select(*columns) if columns else df
