"""Name normal forms used to find spelling variants of one department or job.

The normal form is Unicode NFC, outer white space removed, inner white-space
runs made one space, then lower case. Spark has no Unicode normalisation
function, so this one step is a vectorised pandas UDF over Arrow batches; it
runs on dimension names, which are few.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normal(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


def _nfc(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value)


@F.pandas_udf(T.StringType())
def _normal_udf(names: pd.Series) -> pd.Series:
    return names.map(_normal, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfc_udf(names: pd.Series) -> pd.Series:
    return names.map(_nfc, na_action="ignore")


def normal_name(name: Column | str) -> Column:
    """Case-, space- and Unicode-form-insensitive key of a name."""
    return _normal_udf(F.col(name) if isinstance(name, str) else name)


def nfc(name: Column | str) -> Column:
    """The NFC form of a name."""
    return _nfc_udf(F.col(name) if isinstance(name, str) else name)
