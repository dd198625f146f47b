"""Keeps the columns of documents apart from working columns, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(documents: DataFrame, *more: Column) -> DataFrame:
    """`text`, the other columns as the struct `row`, and the columns `more`."""
    return documents.select("text", F.struct(*[name for name in documents.columns if name != "text"]).alias("row"), *more)


def unpacked(rows: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The `columns` of packed rows in their order, followed by `more` columns that were added since."""
    kept = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in columns]
    return rows.select(*kept, *more)


def unused_name(documents: DataFrame, name: str) -> str:
    """`name`, followed by as many underscores as it takes until no column of `documents` has it."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name
