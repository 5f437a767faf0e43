"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(text: Column) -> Column:
    """Delete every single and double quote and nothing else."""
    return F.translate(text, "'\"", "")


def normalized(text: Column) -> Column:
    """Upper case without trailing spaces, for codes typed by hand."""
    return F.upper(F.rtrim(text))
