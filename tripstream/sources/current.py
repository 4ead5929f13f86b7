"""A stored table that keeps one current row for each key while batches are merged into it.

The rows lie in buckets of consecutive keys.  Merging a batch reads and rewrites
only the buckets that its keys fall into; all others keep their files.  Each merge makes
a version: a small list that says which folder holds each bucket.  A version is
complete once its list is there, so a merge that broke off is simply done again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstream.session import OwnFolders, ensure_dir, get_note, names_in, path_exists, put_note

VERSION = "v{:012d}"


def newest(key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep a key's incoming row, or the stored one if there is none; of several incoming ones the greatest."""

    def merged(rows: DataFrame) -> DataFrame:
        rest = [name for name in rows.columns if name not in (key, "is_new")]
        best = rows.groupBy(key).agg(F.max(F.struct("is_new", *rest)).alias("row"))
        return best.select(key, *(F.col(f"row.{name}").alias(name) for name in rest))

    return merged


class CurrentTable:
    """The table in folder ``path``, with columns ``schema``, of which ``key`` is a whole number and never null.

    ``width`` keys share a bucket, so a bucket has at most that many rows.  ``merge``
    turns stored and incoming rows, told apart by ``is_new``, into one row for each key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, width: int = 1_000_000,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.schema, self.key, self.width = spark, path.rstrip("/"), schema, key, width
        self.combined = merge or newest(key)
        self.own, self.replaced = OwnFolders(spark), []

    def buckets(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket, in the last version up to ``version``."""
        for name in reversed(names_in(self.spark, f"{self.path}/versions")):
            if re.fullmatch(r"v\d+", name) and (version is None or name <= VERSION.format(version)):
                return {int(at): folder for at, folder in get_note(self.spark, f"{self.path}/versions/{name}").items()}
        return {}

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(list(self.buckets(version).values()))

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def merge(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes`` as ``version``, a number greater than those before; a version that is there stays as it is."""
        name = VERSION.format(version)
        if path_exists(self.spark, f"{self.path}/versions/{name}"):
            return
        bucket = F.expr(f"`{self.key}` div {self.width}")
        incoming = self.own.new(f"{self.path}/incoming/{name}")
        changes.select(*self.schema.names).write.mode("overwrite").parquet(incoming)  # computed once, read twice
        changes = self.spark.read.schema(self.schema).parquet(incoming)
        touched = [row[0] for row in changes.select(bucket).distinct().collect()]
        before = self.buckets(version - 1)

        stored = self._rows([before[at] for at in touched if at in before])
        rows = stored.withColumn("is_new", F.lit(False)).unionByName(changes.withColumn("is_new", F.lit(True)))
        merged = self.combined(rows).select(*self.schema.names).withColumn("bucket", bucket)
        self.own.new(f"{self.path}/rows/{name}")
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/{name}")

        after = before | {at: f"rows/{name}/bucket={at}" for at in touched}
        if f"{self.path}/rows/{name}" in self.own.made:
            self.own.made.update(f"{self.path}/{after[at]}" for at in touched)
        put_note(self.spark, f"{ensure_dir(self.spark, f'{self.path}/versions')}/{name}", after)
        self._clean(incoming, [before[at] for at in touched if at in before])

    def _clean(self, incoming: str, replaced: list[str]) -> None:
        """Remove what no version but the last two needs, as far as this object wrote it."""
        self.own.remove(incoming)
        for folder in self.replaced:
            self.own.remove(f"{self.path}/{folder}")
        self.replaced = replaced
