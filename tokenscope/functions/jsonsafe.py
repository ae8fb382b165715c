"""JSON-safe records: any DataFrame row as one JSON object per line.

Rules, at any depth of structs, arrays and maps: NaN and infinities become null; timestamps become
ISO-8601 text (``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the fraction is not zero);
dates become ``YYYY-MM-DD``; decimals become doubles; map keys become text. Null members are
written as null, never left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenscope.functions.timefmt import iso_timestamp_text


def json_safe(col: Column, dtype: T.DataType) -> Column:
    """``col`` rewritten by the rules above according to its type ``dtype``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = col.cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    if isinstance(dtype, T.DecimalType):
        return col.cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_timestamp_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: json_safe(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        keyed = F.transform_keys(col, lambda k, _v: json_safe(k, dtype.keyType).cast("string"))
        return F.transform_values(keyed, lambda _k, v: json_safe(v, dtype.valueType))
    if isinstance(dtype, T.StructType):
        return F.struct(*[json_safe(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return col


def json_record(df: DataFrame, columns: list[str] | None = None) -> Column:
    """JSON text of ``columns`` (default: all) of each row, by the rules above."""
    wanted = set(columns or df.columns)
    fields = [
        json_safe(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields if f.name in wanted
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_json_records(df: DataFrame, column: str = "record", keep: list[str] | None = None) -> DataFrame:
    """One JSON text per row in ``column`` (plus the ``keep`` columns as they are, not in the JSON)."""
    keep = keep or []
    record = json_record(df, [c for c in df.columns if c not in keep])
    return df.select(*keep, record.alias(column))
