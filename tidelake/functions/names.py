"""Case conversion of names, as Spark column expressions and for renaming a table's columns.

camel_to_snake: every uppercase letter becomes '_' plus its lowercase, then
leading underscores are removed (``HTTPCode`` gives ``h_t_t_p_code``).
snake_to_camel: split on '_', title-case each part (a letter is upper-cased
when it starts the part or follows a non-letter, other letters are
lower-cased) and join (``last4digits`` gives ``Last4Digits``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUNS = r"(\p{L}+|[^\p{L}]+)"


def camel_to_snake_col(name: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    chars = F.split(name, "")
    marked = F.transform(chars, lambda c: F.when(c.rlike(r"^\p{Lu}$"), F.concat(F.lit("_"), F.lower(c)))
                         .otherwise(c))
    return F.regexp_replace(F.array_join(marked, ""), r"^_+", "")


def snake_to_camel_col(name: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name

    def title(part: Column) -> Column:
        runs = F.regexp_extract_all(part, F.lit(_RUNS), 1)
        cased = F.transform(runs, lambda run: F.when(
            run.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))))
            .otherwise(run))
        return F.array_join(cased, "")

    return F.array_join(F.transform(F.split(name, "_"), title), "")


def rename_columns(df: DataFrame, convert: Callable[[Column], Column] = camel_to_snake_col) -> DataFrame:
    """Rename every column with ``convert``; names that become equal raise."""
    new_names = df.sparkSession.range(1).select(F.array(*(convert(F.lit(c)) for c in df.columns))).first()[0]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names, strict=True):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} would both be named {new!r}")
        seen[new] = old
    return df.toDF(*new_names)
