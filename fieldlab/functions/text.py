"""Text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(text: Column | str) -> Column:
    """Text without white space at either end; NULL stays NULL."""
    return F.trim(text, F.lit(" \t\n\r\f\v"))
