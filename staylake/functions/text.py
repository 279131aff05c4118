"""Text normal form for label audits.

Spark has no built-in Unicode normalisation, so this is an Arrow-batched
pandas UDF.  Callers apply it to *distinct* stored values (after a
``groupBy``), so the Python work is proportional to the number of distinct
labels, not to the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normal_form_text(value: str | None) -> str | None:
    """Unicode NFC, white space trimmed at both ends, then lower-cased."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


def normal_form(c: Column | str) -> Column:
    """Column of :func:`normal_form_text` values.

    The UDF body is defined here, self-contained, so it is shipped to the
    Python workers by value and needs no installed copy of this package."""

    @pandas_udf("string")
    def _normal_form(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFC", v).strip().lower(), na_action="ignore")

    return _normal_form(c)
