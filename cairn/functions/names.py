"""Column-name helpers: names may hold dots, brackets and spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for any name."""
    return F.col(quote(name))
