"""Sinks: Parquet tables, text-line folders and a folder whose content each run replaces.

A plain write to a folder that already exists fails, so no job deletes or doubles
what is there.  Give each run a folder of its own, or use :func:`replace_table`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripstream.session import ensure_dir, move, names_in


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the table read back."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema if not partition_by else None)


def write_growing_texts(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, for texts that begin as the text of the row before does.

    Parquet then stores of each text only what differs from the row before.  So a table
    of running concatenations takes room for the joined texts once, not once a row.
    """
    df.write.option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "false").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


#: Names of the files that :func:`replace_table` writes, by which it knows its own.
OWN_FILE = re.compile(r"table-[0-9a-f]{32}-part-.*")
EARLIER, STAGED = "_earlier", "_staged"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the content of the folder ``path`` and return it read back from there.

    The folder may be missing, empty, or hold what this function wrote before;
    that then moves to a hidden sub-folder, where readers don't see it and its
    owner can delete it.  Anything else in the folder raises an error and nothing changes.
    ``df`` may itself read from the folder.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid4().hex
    found = names_in(spark, path)
    own = [name for name in found if OWN_FILE.fullmatch(name)]
    foreign = set(found) - set(own) - {EARLIER, STAGED}
    if foreign:
        raise FileExistsError(f"{path} holds files that were not written here, such as {min(foreign)}")
    staged = f"{path}/{STAGED}/{run}"
    df.write.parquet(staged)
    if own:
        ensure_dir(spark, f"{path}/{EARLIER}/{run}")
    for name in own:
        move(spark, f"{path}/{name}", f"{path}/{EARLIER}/{run}/{name}")
    for name in names_in(spark, staged):
        if name.startswith("part-"):
            move(spark, f"{staged}/{name}", f"{path}/table-{run}-{name}")
    return read_table(spark, path, df.schema)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write a one-column string DataFrame as a text folder and read it back."""
    col = lines.columns[0]
    lines.select(col).write.text(path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", col)
