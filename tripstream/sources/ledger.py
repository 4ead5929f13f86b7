"""A stored table that grows by whole days and never changes a day that it holds.

Each run adds its days in a folder of its own.  They belong to the table once a small
note names that folder, so a run that broke off is simply done again.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstream.session import ensure_dir, get_note, names_in, put_note


class Ledger:
    """The table in folder ``path``, with columns ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _notes(self) -> list[str]:
        return [name for name in names_in(self.spark, f"{self.path}/closed") if len(name) == len("2026-03-02")]

    def last_day(self) -> dt.date | None:
        """The last day that is closed, or None."""
        notes = self._notes()
        return dt.date.fromisoformat(notes[-1]) if notes else None

    def read(self) -> DataFrame:
        folders = [get_note(self.spark, f"{self.path}/closed/{name}") for name in self._notes()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def close(self, rows: DataFrame, through: dt.date) -> None:
        """Add ``rows``, those of all days after the last closed one up to ``through``."""
        last = self.last_day()
        if last and through <= last:
            raise ValueError(f"{through} is closed already")
        folder = f"days/{uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        put_note(self.spark, f"{ensure_dir(self.spark, f'{self.path}/closed')}/{through.isoformat()}", folder)
