"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def canonical(text: str | None) -> str | None:
    """Compatibility-normalised (NFKC), space-trimmed, case-folded form of a name.

    NFKC turns no-break spaces into spaces and composed and decomposed
    accents into one form; case folding removes case differences.
    """
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().casefold()


def canonical_name(texts: Column) -> Column:
    """``canonical`` as a vectorised (Arrow-batched) column expression.

    The worker-side functions are defined here, inside the call, so they are
    shipped to the executors by value: executors need no copy of this package.
    """

    def normalise(text: str) -> str:
        import unicodedata as ud

        return ud.normalize("NFKC", text).strip().casefold()  # the rule of ``canonical``

    @F.pandas_udf(StringType())
    def canonical_batch(batch: pd.Series) -> pd.Series:
        return batch.map(normalise, na_action="ignore")

    return canonical_batch(texts)
