"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricebook.sources.workspace import new_run_folder


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under the cluster's shared folder and return what reads it.

    Later steps start from the files, so nothing before them runs again, also
    when executors are lost.
    """
    path = new_run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
