"""Type conversion that refuses to lose values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def strict_cast(c: Column, name: str, dtype: DataType) -> Column:
    """Cast ``c`` to ``dtype``, failing the job on a value that does not parse
    or, like 4.7 as an integer, would change.

    A plain cast would turn unparseable text into NULL when ANSI mode is
    off; this raises instead, whatever the session's setting.
    """
    parsed = c.try_cast(dtype)
    message = F.concat(
        F.lit(f"value of column {name} does not parse as {dtype.simpleString()}: "),
        c.cast("string"),
    )
    lost = parsed.isNull()
    if isinstance(dtype, IntegralType):
        lost = lost | (c.try_cast("double") != parsed.cast("double"))
    return F.when(c.isNotNull() & lost, F.raise_error(message)).otherwise(parsed)
