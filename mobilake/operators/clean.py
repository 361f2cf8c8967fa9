"""Row-level cleaning: rename and type, impute codes, null or clamp impossible values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilake.functions.columns import parse_double


def conform(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Rename source columns (``mapping`` from target name to source name) and cast to ``schema``.

    Doubles cast to int truncate toward zero; NULL stays NULL. A value that does not fit the
    target type becomes NULL instead of failing the load, which the load-fidelity checks then
    report as an added NULL. Columns absent from the source come out NULL.
    """
    out = []
    for f in schema.fields:
        src = mapping.get(f.name, f.name)
        if src in df.columns:
            out.append(F.col(src).try_cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def impute(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULL codes with defaults; codes outside the domain are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def at_least_one(df: DataFrame, c: str, default: int = 1) -> DataFrame:
    """A count that is NULL or not positive becomes ``default``."""
    return df.withColumn(c, F.when(F.col(c).isNull() | (F.col(c) <= 0), F.lit(default)).otherwise(F.col(c)))


def null_outside(df: DataFrame, cols: Sequence[str], lo, hi) -> DataFrame:
    """Values outside ``lo..hi`` become NULL."""
    return df.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c in cols})


def clamp_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``, which would give 0)."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols})


def within_window(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Rows whose instant parsed and lies in ``[start, end)``."""
    return df.filter(
        F.col(ts).isNotNull()
        & (F.col(ts) >= F.to_timestamp(F.lit(start)))
        & (F.col(ts) < F.to_timestamp(F.lit(end)))
    )


def parse_measures(df: DataFrame, cols: Sequence[str], scale: int = 2) -> DataFrame:
    """Text measures as doubles rounded half up to ``scale`` places; bad text gives NULL."""
    return df.withColumns({c: F.round(parse_double(c), scale) for c in cols})


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def fold_unknown(c: str | Column, tokens: Sequence[str] = ("N/A", "Unknown", ""), label: str = "Unknown") -> Column:
    """Trimmed text equal to one of ``tokens`` becomes ``label``; NULL stays NULL."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(v).isin(*tokens), F.lit(label)).otherwise(v)


def last_path_segment(c: str | Column) -> Column:
    """The file name of a path: the text after the final '/'."""
    v = F.col(c) if isinstance(c, str) else c
    return F.element_at(F.split(v, "/"), -1)
