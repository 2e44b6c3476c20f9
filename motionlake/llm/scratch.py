"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motionlake.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat its work nor depend on executors that may
    be lost, and the planner knows the table's size. A join with counts that
    were written first can also split a hot key over many tasks, which it
    cannot where the counting itself holds each key together. Tables stay until the
    folder is cleared, since results are read from them lazily.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
