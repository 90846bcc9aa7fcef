"""First-value attribution: give every row of a group the group's earliest known value.

For each column, the filled value is the one at the group's earliest ``ts`` where the column
is non-NULL; when several rows share that ``ts``, the smallest value wins, so the result
does not depend on row order. A group with no non-NULL value gets NULL. Later non-NULL values
are overwritten too.

This is computed as aggregations plus a join rather than as a window. Rows are reduced to
one per group and distinct value with its earliest ``ts`` (a hash aggregation that combines
on the map side, so a hot group - one device sending a tenth of all rows, or every
consent-less row of an app and day - is reduced before any shuffle); the earliest known
value is then taken over that reduced set; and the join of rows with the one-row-per-group
result is a plain equi-join that adaptive query execution can split when one key is skewed.
A window would have to hold every row of a group in one task. Reports avoid even the join
when their measures merge from partial results (``aggregate.aggregate_report_by_user_day``).

NULL keys are matched NULL-safely, so all NULL users of an app, platform and day form one
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.session import named
from eventwide.spec import USER_DAY


def earliest_known(value: Column, order: Column) -> Column:
    """Aggregate: the value at the earliest ``order`` where it is non-NULL (smallest on ties)."""
    return F.min(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))["v"]


def first_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = USER_DAY, order: str = "ts"
) -> DataFrame:
    """One row per group of ``keys`` with the earliest known value of each column.

    Rows are first reduced to one per group and combination of values with its earliest
    ``order`` (a hash aggregation with fixed-width buffers); the earliest known values are
    then taken over that reduced set.
    """
    pairs = df.groupBy(*[named(c) for c in (*keys, *columns)]).agg(F.min(order).alias("__first"))
    return pairs.groupBy(*keys).agg(*[earliest_known(named(c), F.col("__first")).alias(c) for c in columns])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> tuple[DataFrame, DataFrame]:
    """Join on ``keys`` where NULL equals NULL; returns the joined frame and ``right``'s alias.

    ``right``'s key columns are renamed so the result keeps ``left``'s columns unambiguous.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[named(c) for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__key_{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how), renamed


def fill_first_value(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = USER_DAY, order: str = "ts"
) -> DataFrame:
    """Replace each of ``columns`` in every row by its group's earliest known value.

    Rows and column order are kept; only the filled columns change.
    """
    columns = list(dict.fromkeys(columns))
    if not columns:
        return df
    fills = first_values(df, columns, keys, order)
    joined, _ = null_safe_join(df.drop(*columns), fills, keys)
    return joined.select(*[named(c) for c in df.columns])


def fill_by_prefix(
    columns: Sequence[str], prefixes: Sequence[str], base_columns: Sequence[str] | None = None
) -> tuple[list[str], list[str]]:
    """Which columns a list of fill prefixes selects.

    For each prefix in order, every parameter column starting with it is filled, once; a
    prefix that matches no parameter column names a base column (such as ``country``). When
    ``base_columns`` is given, a prefix that is not one of them fills nothing. Returns
    (filled columns in fill order, remaining parameter columns in their order).
    """
    filled: list[str] = []
    remaining = list(columns)
    for prefix in prefixes:
        matches = [c for c in remaining if c.startswith(prefix)]
        if matches:
            filled.extend(m for m in matches if m not in filled)
            remaining = [c for c in remaining if c not in matches]
        elif prefix not in filled and (base_columns is None or prefix in base_columns):
            filled.append(prefix)
    return filled, remaining
