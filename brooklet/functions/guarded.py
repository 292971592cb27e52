"""Per-row Python functions that never fail a job.

A function that may raise on some rows is wrapped so that every row yields either a
result or an error text. The wrapper is an Arrow-batched pandas UDF: rows travel to the
Python worker in columnar batches, and only the user function itself runs per row.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GUARDED_SCHEMA = "result string, error string"


def guarded(fn: Callable[[object], str | None]) -> Callable[[Column], Column]:
    """Wrap ``fn`` into a column function returning ``struct<result, error>``.

    On success ``result`` holds the text and ``error`` is null; when ``fn`` raises,
    ``result`` is null and ``error`` names the exception.
    """

    @F.pandas_udf(GUARDED_SCHEMA)
    def apply(values: pd.Series) -> pd.DataFrame:
        results: list[str | None] = []
        errors: list[str | None] = []
        for value in values:
            if value is not None and not isinstance(value, str) and pd.isna(value):
                value = None
            try:
                out = fn(value)
                results.append(None if out is None else str(out))
                errors.append(None)
            except Exception as exc:  # a failing row is reported, never raised
                results.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"result": results, "error": errors})

    return apply


def text_after_first_word(name: str | None) -> str:
    """The text after the first run of white space in the trimmed ``name``.

    Raises when ``name`` is null or holds a single word.
    """
    if name is None:
        raise ValueError("name is null")
    parts = name.strip().split(None, 1)
    if len(parts) < 2:
        raise ValueError(f"no white space in {name!r}")
    return parts[1]
