"""Names for columns that operators add to tables of any shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, followed by underscores if ``docs`` has a column of that name already."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def all_of(docs: DataFrame, *but: str) -> list[Column]:
    """The columns of ``docs`` other than ``but``, whatever characters their names hold."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c not in but]
