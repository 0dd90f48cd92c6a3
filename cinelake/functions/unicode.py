"""Unicode normalization and case folding.

Spark has no built-in Unicode normalization, so this is a small
Arrow-batched pandas UDF. Callers apply it to distinct values only (names,
titles), after Spark has reduced the data, never to whole tables.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Ship these helpers to Python workers by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _folder(form: str):
    def fold(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else unicodedata.normalize(form, v).casefold())

    return fold


@pandas_udf(T.StringType())
def _nfc_casefold(s: pd.Series) -> pd.Series:
    return _folder("NFC")(s)


@pandas_udf(T.StringType())
def _nfkc_casefold(s: pd.Series) -> pd.Series:
    return _folder("NFKC")(s)


def nfc_casefold(c: str | Column) -> Column:
    """Unicode NFC form, then Python-style case folding."""
    return _nfc_casefold(F.col(c) if isinstance(c, str) else c)


def nfkc_casefold(c: str | Column) -> Column:
    """Unicode NFKC form, then Python-style case folding."""
    return _nfkc_casefold(F.col(c) if isinstance(c, str) else c)
