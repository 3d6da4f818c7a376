"""Text normalisation used to compare names written in different ways."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalise(text: str | None) -> str | None:
    """NFKC, case-fold, trim and collapse inner runs of white space to one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _SPACES.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def _normalise_batch(values: pd.Series) -> pd.Series:
    return values.map(normalise, na_action="ignore")


def normalised_text(text: Column) -> Column:
    """Column form of :func:`normalise`, evaluated in Arrow batches.

    Spark has no Unicode NFKC normalisation built in, so this is the one place
    the package runs Python per value; it is a vectorised pandas UDF.
    """
    return _normalise_batch(text)
