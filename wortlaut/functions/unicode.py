"""Unicode normalization checks.

Spark has no built-in Unicode normalization, so the check is an Arrow-batched
pandas UDF.  Text made only of Latin-1 characters is always in composed form
(NFC); such rows reach the UDF as nulls, so only the other texts cross to Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfc_udf():
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("boolean")
    def nfc(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: None if v is None else unicodedata.is_normalized("NFC", v))

    return nfc


def is_nfc(text: Column) -> Column:
    """True when ``text`` equals its NFC normalization; null for null."""
    beyond_latin1 = text.rlike("[^\\x{0000}-\\x{00FF}]")
    checked = _nfc_udf()(F.when(beyond_latin1, text))
    return F.when(text.isNotNull(), F.coalesce(checked, F.lit(True)))
