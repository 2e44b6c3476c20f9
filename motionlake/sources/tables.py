"""Landed tables by name, and the folder helpers the writing jobs share:
stream paths, the library's table mark and data detection."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from motionlake.session import new_work_dir

TOPIC_RECORDS = "topic_records"
RAW_UPLOADS = "raw_uploads"
METRIC_REVISIONS = "metric_revisions"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; filters and column
    choices made later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a streaming file source can watch.

    Streaming file sources watch folders. A single landed file is addressed
    by a glob that matches exactly that file, so the same table can be read
    as a batch or drained as a stream.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


# A file the library writes into every table folder it creates. Parquet
# readers skip names starting with an underscore.
TABLE_MARK = "_MOTIONLAKE_TABLE"


def claim_table(spark: SparkSession, path: str) -> None:
    """Allow the library to replace files under ``path``, or refuse.

    Jobs that replace a table (a recompute, a retried micro-batch, a merge)
    only ever touch folders the library created: a missing or empty folder
    is created and marked, a marked folder is accepted, and any other folder
    raises instead of being overwritten.
    """
    fs, folder = _fs(spark, path)
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, TABLE_MARK)
    if fs.exists(folder):
        if fs.exists(mark):
            return
        if len(fs.listStatus(folder)) > 0:
            raise ValueError(f"{path} holds files this library did not write; refusing to replace them")
    else:
        fs.mkdirs(folder)
    mark_table(spark, path)


def mark_table(spark: SparkSession, path: str) -> None:
    """Write the library's mark into a table folder it has just written (a
    whole-table overwrite replaces the folder, mark included)."""
    fs, folder = _fs(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, TABLE_MARK), True).close()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any data file or partition folder."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))


def read_number(spark: SparkSession, path: str) -> int | None:
    """The number kept in a file, or None when it is missing or cut short."""
    fs, file = _fs(spark, path)
    if not fs.exists(file) or fs.getFileStatus(file).getLen() != 8:
        return None
    stream = fs.open(file)
    try:
        return stream.readLong()
    finally:
        stream.close()


def write_number(spark: SparkSession, path: str, number: int) -> None:
    """Keep one number in a file, in place of an earlier one."""
    fs, file = _fs(spark, path)
    stream = fs.create(file, True)
    try:
        stream.writeLong(number)
    finally:
        stream.close()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared folder and read them back, so
    that the planner knows their size before it plans a join with them."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_folder(rows: DataFrame, path: str) -> None:
    """Write rows to the new folder ``path``, which appears only when complete.

    They are written beside it first, under a name that readers skip. A folder
    that is already there stays as it is, so a repeated write changes nothing.
    """
    spark = rows.sparkSession
    fs, folder = _fs(spark, path)
    if fs.exists(folder):
        return
    fresh = f"{folder.getParent()}/_new-{uuid.uuid4().hex}"
    rows.write.parquet(fresh)
    move_folder(spark, fresh, path)


def write_parts(rows: DataFrame, key: str, path: str) -> Iterator[tuple[int, str]]:
    """Write rows in one job, apart by the whole number ``key``, and name each part and its folder in rising order.

    A part is one file with all columns but ``key``. The parts lie under a name
    in ``path`` that readers skip, for the caller to move where they belong.
    """
    spark = rows.sparkSession
    fresh = f"{path}/_new-{uuid.uuid4().hex}"
    rows.repartition(key).write.partitionBy(key).parquet(fresh)
    for number in sorted(int(name.split("=")[1]) for name in folder_names(spark, fresh, f"{key}=")):
        yield number, f"{fresh}/{key}={number}"


def move_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Move a folder to the new name ``path``, where it appears as a whole."""
    fs, target = _fs(spark, path)
    if not fs.rename(_fs(spark, folder)[1], target):
        raise OSError(f"could not publish {path}")


def move_files(spark: SparkSession, folder: str, path: str) -> None:
    """Move the files of a folder into the folder ``path``, beside those that are there."""
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        move_folder(spark, folder, path)
        return
    for file in fs.listStatus(_fs(spark, folder)[1]):
        if not fs.rename(file.getPath(), target):
            raise OSError(f"could not move {file.getPath()} to {path}")


def set_file_time(spark: SparkSession, folder: str, milliseconds: int) -> None:
    """Set when the files of a folder were last changed."""
    fs, path = _fs(spark, folder)
    for file in fs.listStatus(path):
        fs.setTimes(file.getPath(), milliseconds, -1)


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return fs.exists(folder)


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in ``path`` that start with ``prefix``, sorted; none if it does not exist."""
    fs, folder = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in names if name.startswith(prefix))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)
