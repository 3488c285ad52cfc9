"""Writers that publish a finished folder in one step, and the CSV report format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcredit.session import exists, names_beside, new_id, rename

#: CSV format of exported reports: UTF-8, header line, millisecond timestamps, empty nulls, and
#: quotes doubled inside quoted text, as other tools expect.
#: Spark's writer trims text by default; tags such as `` cpm`` must keep their spaces.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}


def publish(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
            partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` to a staging folder, then move it to ``target`` by rename.

    Readers of ``target`` never see a half-written folder.  A previous folder is moved
    aside to ``<target>.previous-<id>`` (kept for rollback) rather than deleted, and moved
    back if the new one can't take its place.  If the run stops between the two moves,
    ``finish_publishing`` does the second.
    """
    spark = df.sparkSession
    run = new_id()
    staging = f"{target}.staging-{run}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    previous = f"{target}.previous-{run}"
    replaces = exists(spark, target)
    if replaces and not rename(spark, target, previous):
        raise RuntimeError(f"could not move {target} aside")
    if not rename(spark, staging, target):
        if replaces:
            rename(spark, previous, target)
        raise RuntimeError(f"could not publish {staging} to {target}")
    return target


def finish_publishing(spark: SparkSession, target: str) -> None:
    """Put the new folder in place if a run stopped after it had moved the previous one aside.

    Jobs that build on their own earlier output call this before they look for it.
    """
    if exists(spark, target):
        return
    names = names_beside(spark, target)
    for run in [n.rpartition(".previous-")[2] for n in names if ".previous-" in n]:
        staging = f"{target}.staging-{run}"
        if staging.rpartition("/")[2] in names and not rename(spark, staging, target):
            raise RuntimeError(f"could not publish {staging} to {target}")


def write_csv_report(df: DataFrame, target: str, rows_per_file: int | None = None,
                     partition_by: Sequence[str] | None = None) -> str:
    """Export a report as CSV files with a header into ``target``, replacing it in one step.

    Tasks write their own files, of at most ``rows_per_file`` rows if that is given, and in
    folders of their own for the values of ``partition_by``.
    """
    limit = {} if rows_per_file is None else {"maxRecordsPerFile": str(rows_per_file)}
    return publish(df, target, fmt="csv", options=CSV_OPTIONS | limit, partition_by=partition_by)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported report back with its schema (ids stay text, timestamps zoneless)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).options(mode="FAILFAST", multiLine="true").csv(path)
