"""Text as a store that ignores case and accents compares it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _folder():
    """Build the folding function inside a closure, so Spark ships it to the
    Python workers by value and they need not import this package."""
    import unicodedata as ud

    def fold_text(text: str | None) -> str | None:
        """Canonical decomposition, combining marks removed, then full case folding."""
        if text is None:
            return None
        decomposed = ud.normalize("NFD", text)
        return "".join(ch for ch in decomposed if not ud.combining(ch)).casefold()

    return fold_text


fold_text = _folder()


def folded(c: Column | str) -> Column:
    """The text without case and accents; white space is kept.

    Spark's built-in functions don't decompose Unicode text, so this is a
    vectorized pandas UDF; apply it to distinct names.
    """
    fold = _folder()

    def fold_names(names: pd.Series) -> pd.Series:
        return names.map(fold)

    return F.pandas_udf(fold_names, T.StringType())(c)
