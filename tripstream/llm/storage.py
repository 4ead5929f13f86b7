"""Tables written between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstream.session import run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Later steps then start from stored rows, also after an executor is lost.
    """
    path = run_dir(frame.sparkSession, f"llm-{name}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
