"""Stores for window-metric rows: a JDBC table and Parquet tables.

The metric job appends one cumulative row per revised (window, sensor) and
micro-batch. Two layouts are offered:

* :class:`JdbcMetricTable` appends to a relational table, created by Spark on
  first write, and scans it back with the sensor filter pushed to the
  database.
* :class:`ParquetChangelog` keeps the changelog as Parquet partitioned by
  ``batch_id``. A batch is written with dynamic partition overwrite, so a
  retried micro-batch replaces its own partition instead of adding copies,
  and readers of one batch prune to one folder.

:func:`merge_revisions` keeps a keyed current-metrics table with one row per
(window start, sensor), as a few runs of merged micro-batches, so that a merge
costs what its batch does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionlake.operators.serving import latest_revisions
from motionlake.schema import CHARTED_SENSORS, REVISION_COLUMNS, REVISION_SCHEMA
from motionlake.sources.tables import (
    claim_table,
    folder_exists,
    folder_names,
    has_data,
    mark_table,
    move_files,
    move_folder,
    publish_folder,
    read_number,
    write_number,
    write_parts,
)

# Revisions are numbered by micro-batch, and above that by rounds of corrections:
# the upper part of a stored batch id counts the rounds before it.
ROUND_BITS = 40
_CORRECTION_ROUND = "_correction_round"


class JdbcMetricTable:
    """A relational metric table reached over JDBC.

    ``batchsize`` rows go in one insert round trip and ``num_partitions``
    bounds the concurrent connections of a write or a scan. A scan is split
    into ``num_partitions`` range queries when ``partition_column`` (such as
    ``batch_id``) and its bounds are given; otherwise one connection reads it.
    """

    def __init__(
        self,
        url: str,
        table: str = "sensor_metrics",
        properties: dict[str, str] | None = None,
        batchsize: int = 10_000,
        num_partitions: int = 8,
        column_types: str | None = None,
        partition_column: str | None = None,
        lower_bound: int | None = None,
        upper_bound: int | None = None,
    ) -> None:
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batchsize = batchsize
        self.num_partitions = num_partitions
        self.column_types = column_types
        self.partition_column = partition_column
        self.lower_bound = lower_bound
        self.upper_bound = upper_bound

    def write_options(self) -> dict[str, str]:
        opts = {
            **self.properties,
            "url": self.url,
            "dbtable": self.table,
            "batchsize": str(self.batchsize),
            "numPartitions": str(self.num_partitions),
        }
        if self.column_types:
            opts["createTableColumnTypes"] = self.column_types
        return opts

    def append(self, rows: DataFrame) -> None:
        """Append rows; the table is created on the first write, and rows
        already there are never changed."""
        rows.write.format("jdbc").options(**self.write_options()).mode("append").save()

    def read_options(self) -> dict[str, str]:
        opts = {**self.properties, "url": self.url, "dbtable": self.table, "numPartitions": str(self.num_partitions)}
        if self.partition_column and self.lower_bound is not None and self.upper_bound is not None:
            opts.update(
                partitionColumn=self.partition_column,
                lowerBound=str(self.lower_bound),
                upperBound=str(self.upper_bound),
            )
        return opts

    def scan(self, spark: SparkSession, sensor_name: str | None = None) -> DataFrame:
        """Every stored row; a sensor filter is pushed into the database."""
        df = spark.read.format("jdbc").options(**self.read_options()).load()
        return df if sensor_name is None else df.where(F.col("sensor_name") == F.lit(sensor_name))

    def latest_rows_query(self, sensor_name: str, n: int = 10) -> str:
        """SQL for the newest ``n`` rows of one sensor, sorted and cut by the database."""
        name = sensor_name.replace("'", "''")
        return (
            f"SELECT {', '.join(REVISION_COLUMNS)} FROM {self.table} WHERE sensor_name = '{name}' "
            f"ORDER BY enddate DESC, batch_id DESC LIMIT {n:d}"
        )

    def latest_rows(self, spark: SparkSession, names: Sequence[str] = CHARTED_SENSORS, n: int = 10) -> DataFrame:
        """The newest ``n`` rows of each sensor; no other row leaves the database."""
        reader = spark.read.format("jdbc").options(**{**self.properties, "url": self.url})
        return reduce(DataFrame.unionByName, (reader.option("query", self.latest_rows_query(name, n)).load() for name in names))


class ParquetChangelog:
    """The metric changelog as Parquet partitioned by ``batch_id``."""

    def __init__(self, path: str) -> None:
        self.path = path

    def _writer(self, rows: DataFrame):
        return (
            rows.select(*REVISION_COLUMNS)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as they are; the table is created when missing."""
        claim_table(rows.sparkSession, self.path)
        self._writer(rows).mode("append").parquet(self.path)

    def append_batches(self, rows: DataFrame) -> None:
        """Append the micro-batches of a changelog one after the other, in
        rising order. Their files are written in one job; then each batch is
        added to the table on its own. Rows already there are not touched."""
        spark = rows.sparkSession
        claim_table(spark, self.path)
        for batch_id, folder in write_parts(rows.select(*REVISION_COLUMNS), "batch_id", self.path):
            move_files(spark, folder, f"{self.path}/batch_id={batch_id}")

    def write_batches(self, rows: DataFrame) -> None:
        """Write whole micro-batches from a changelog that may hold retried
        copies: every ``batch_id`` present replaces its stored partition,
        others stay. A batch's own rows never repeat, so exact copies (from
        retries) collapse. Writing a batch again changes nothing. The files of
        all batches are written in one job; then each batch takes its place."""
        claim_table(rows.sparkSession, self.path)
        self._writer(rows.dropDuplicates().hint("rebalance", "batch_id")).mode("overwrite").parquet(self.path)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch under ``batch_id``, replacing any earlier
        attempt of the same batch (no shuffle: the rows are written as they
        come)."""
        tagged = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        claim_table(rows.sparkSession, self.path)
        self._writer(tagged).mode("overwrite").parquet(self.path)

    def write_stream_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a stream's micro-batch as newer than all corrections so far,
        and return its rows as stored."""
        spark = rows.sparkSession
        corrected = read_number(spark, f"{self.path}/{_CORRECTION_ROUND}")
        revision = (corrected << ROUND_BITS) + batch_id + 1 if corrected else batch_id
        self.write_batch(rows, revision)
        folder = f"{self.path}/batch_id={revision}"
        if not folder_exists(spark, folder):
            return spark.createDataFrame([], REVISION_SCHEMA)
        return spark.read.schema(REVISION_SCHEMA).option("basePath", self.path).parquet(folder).select(*REVISION_COLUMNS)

    def write_corrections(self, rows: DataFrame) -> None:
        """Write corrected rows as newer than all that is stored, but older
        than what a stream writes later. Repeated at once, they replace themselves."""
        spark = rows.sparkSession
        newest = max((int(name[9:]) for name in folder_names(spark, self.path, "batch_id=") if name[9:].isdigit()), default=0)
        repeated = newest and newest % (1 << ROUND_BITS) == 0
        number = (newest >> ROUND_BITS) + (not repeated)
        self.write_batch(rows, number << ROUND_BITS)
        write_number(spark, f"{self.path}/{_CORRECTION_ROUND}", number)

    def copy_without(self, windows: DataFrame, target: ParquetChangelog) -> None:
        """Copy the stored rows to the empty changelog ``target``, all revisions of ``windows`` left out."""
        rows = self.scan(windows.sparkSession).alias("row")
        gone = windows.select("startdate", "sensor_name").alias("gone")
        same = (F.col("row.startdate") == F.col("gone.startdate")) & F.col("row.sensor_name").eqNullSafe(F.col("gone.sensor_name"))
        target.append(rows.join(gone, same, "left_anti").hint("rebalance", "batch_id"))

    def exists(self, spark: SparkSession) -> bool:
        return has_data(spark, self.path)

    def scan(
        self, spark: SparkSession, sensor_name: str | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Stored rows; a ``batch_id`` filter prunes to one partition folder
        and a sensor filter reaches the Parquet reader."""
        if not self.exists(spark):
            return spark.createDataFrame([], REVISION_SCHEMA)
        df = spark.read.schema(REVISION_SCHEMA).parquet(self.path).select(*REVISION_COLUMNS)
        if batch_id is not None:
            df = df.where(F.col("batch_id") == F.lit(batch_id))
        if sensor_name is not None:
            df = df.where(F.col("sensor_name") == F.lit(sensor_name))
        return df


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace a whole Parquet table with ``rows``; a rerun leaves the same
    table. Only a folder this library created is replaced."""
    claim_table(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    mark_table(rows.sparkSession, path)


# So many merges are combined into one run, so many of these into a larger one, and so on.
RUNS_COMBINED = 10
# A run of up to so many merges is left out if a larger one is about to replace it.
MOST_COMBINED = 1000


def _run_path(path: str, first: int, last: int) -> str:
    return f"{path}/run-{first}-{last}"


def _runs(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last merge of the runs that make up the table, without those that a larger run replaces."""
    found = [tuple(map(int, name.split("-")[1:])) for name in folder_names(spark, path, "run-")]
    runs: list[tuple[int, int]] = []
    for first, last in sorted(found, key=lambda run: (run[0], -run[1])):
        if not runs or last > runs[-1][1]:
            runs.append((first, last))
    return runs


def read_runs(spark: SparkSession, path: str, schema: StructType | str, since: int = 0) -> DataFrame:
    """Rows of the runs that make up the table at ``path``, or of those from merge ``since`` on."""
    runs = [_run_path(path, *run) for run in _runs(spark, path) if run[0] >= since]
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def _combine_runs(spark: SparkSession, path: str, schema: StructType, combine: Callable[[DataFrame], DataFrame], number: int, last: int) -> None:
    """Combine the runs that end with merge ``number``, unless a run that merge ``last`` completes will replace the result."""
    width = RUNS_COMBINED
    while (number + 1) % width == 0:
        first = number + 1 - width
        larger = width * RUNS_COMBINED
        if width >= MOST_COMBINED or number // larger * larger + larger - 1 > last:
            publish_folder(combine(read_runs(spark, path, schema, first)), _run_path(path, first, number))
        width = larger


def add_run(spark: SparkSession, rows: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame], number: int) -> None:
    """Add merge ``number`` to the table at ``path``, whatever the table's size.

    Every tenth merge combines the last ten runs, every hundredth the last
    hundred merges, so a row is rewritten a few times in all and readers open a
    few runs. Replaced runs are not deleted, since a reader may be on them.
    Merges are numbered from 0, and one that is there already stays as it is.
    """
    claim_table(spark, path)
    publish_folder(rows, _run_path(path, number, number))
    _combine_runs(spark, path, rows.schema, combine, number, number)


def merge_revisions(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert changelog rows into the keyed current-metrics table at ``path``.

    Per (window start, sensor) the row with the larger ``batch_id`` wins, so
    merging batches in any order, or a batch twice, gives the same table. The
    batch is added as a run of its own, however old its windows are. One job
    merges into a table at a time.
    """
    runs = _runs(spark, path)
    add_run(spark, batch.select(*REVISION_COLUMNS), path, latest_revisions, runs[-1][1] + 1 if runs else 0)


def merge_batches(spark: SparkSession, changelog: DataFrame, path: str) -> None:
    """Merge the micro-batches of a changelog one after the other, in rising order, as :func:`merge_revisions` does.

    Their files are written in one job; then each batch is added as a run of its own.
    """
    claim_table(spark, path)
    runs = _runs(spark, path)
    begin = runs[-1][1] + 1 if runs else 0
    parts = list(write_parts(changelog.select(*REVISION_COLUMNS, F.col("batch_id").alias("part")), "part", path))
    for number, (_, folder) in enumerate(parts, begin):
        move_folder(spark, folder, _run_path(path, number, number))
        _combine_runs(spark, path, REVISION_SCHEMA, latest_revisions, number, begin + len(parts) - 1)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The keyed current-metrics table, one row per window and sensor."""
    return latest_revisions(read_runs(spark, path, REVISION_SCHEMA))
