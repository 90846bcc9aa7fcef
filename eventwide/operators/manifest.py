"""From the parameter catalog and the settings to the column manifest of each event's table.

The manifest is a table of ``(event_name, position, key, value_type, column_name,
column_type)``: per catalogued event, the ordered parameter columns of its wide table. It
is computed with DataFrame operations over the (small) catalog, and then collected once,
because the columns of every later plan depend on it.

Rules, in order:

1. Keep catalog rows whose key is allow-listed; a key catalogued with several slots takes
   the slot of its last line; repeated lines collapse. Order by allow-list position.
2. Each pinned (key, slot), in settings order, is removed from the list if that exact pair
   is there and put first, so pins end up in reverse order. A pin whose slot differs from
   the catalogued one leaves both columns. Pins apply to every catalogued event.
3. The column name is the snake-cased key. When a name occurs more than once in an event,
   every occurrence gets ``_0``, ``_1``, ... in column order (whole names compared).
4. The column type is the key's override (by its original spelling), otherwise string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventwide.functions.params import snake_case_col
from eventwide.spec import LoaderSpec


@dataclass(frozen=True)
class ParamColumn:
    """One parameter column of an event's wide table."""

    position: int
    key: str
    value_type: str
    column_name: str
    column_type: str


def _listing(df: DataFrame, values: list[tuple], ddl: str) -> DataFrame:
    """A small DataFrame of settings values, built next to ``df``'s session."""
    return df.sparkSession.createDataFrame(values, ddl)


def latest_slots(catalog: DataFrame) -> DataFrame:
    """One row per catalogued (event_name, key): the slot of its last catalog line."""
    return catalog.groupBy("event_name", "key").agg(
        F.max_by("value_type", "line_no").alias("value_type")
    )


def allowed_ranks(catalog: DataFrame, spec: LoaderSpec) -> DataFrame:
    """The allow-list as (key, allow_rank); a key listed twice keeps its last position."""
    ranks: dict[str, int] = {}
    for i, key in enumerate(spec.allowed_params):
        ranks[key] = i
    return _listing(catalog, sorted(ranks.items(), key=lambda kv: kv[1]), "key string, allow_rank int")


def select_params(catalog: DataFrame, spec: LoaderSpec) -> DataFrame:
    """Each event's allow-listed keys with the slot to read and their allow-list rank.

    The allow-list is a settings list, so it is broadcast: its size is bounded by the spec.
    """
    return (
        latest_slots(catalog)
        .join(F.broadcast(allowed_ranks(catalog, spec)), "key")
        .select("event_name", "key", "value_type", "allow_rank")
    )


def _pin_values(spec: LoaderSpec) -> list[tuple[str, str, int]]:
    """The pinned pairs as (key, slot, pin_rank); a repeated pin keeps its last rank."""
    last: dict[tuple[str, str], int] = {}
    for i, pair in enumerate(spec.pinned_params):
        last[tuple(pair)] = i
    return [(k, s, i) for (k, s), i in sorted(last.items(), key=lambda kv: kv[1])]


def ordered_params(catalog: DataFrame, spec: LoaderSpec) -> DataFrame:
    """Allow-listed and pinned parameters of every catalogued event, with their position.

    Pins are a settings list: each catalogued event gets them through ``explode`` of a
    literal array, and the allow-listed rows that equal a pin are removed by an anti-join
    with the broadcast pin list (its size is bounded by the settings).
    """
    pins = _pin_values(spec)
    selected = select_params(catalog, spec)
    parts = []
    if pins:
        pin_list = _listing(catalog, pins, "key string, value_type string, pin_rank int")
        selected = selected.join(
            F.broadcast(pin_list.select("key", "value_type")), ["key", "value_type"], "left_anti"
        )
        pin_array = F.array(
            *[
                F.struct(F.lit(k).alias("key"), F.lit(s).alias("value_type"), F.lit(i).alias("pin_rank"))
                for k, s, i in pins
            ]
        )
        parts.append(
            catalog.select("event_name")
            .distinct()
            .select("event_name", F.explode(pin_array).alias("pin"))
            .select(
                "event_name",
                "pin.key",
                "pin.value_type",
                F.lit(0).alias("group"),
                (-F.col("pin.pin_rank")).alias("rank"),
            )
        )
    parts.append(
        selected.select(
            "event_name", "key", "value_type", F.lit(1).alias("group"), F.col("allow_rank").alias("rank")
        )
    )
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    order = Window.partitionBy("event_name").orderBy("group", "rank")
    return rows.select(
        "event_name",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "key",
        "value_type",
    )


def column_manifest(catalog: DataFrame, spec: LoaderSpec) -> DataFrame:
    """The ordered parameter columns of every catalogued event (excluded events included)."""
    ordered = ordered_params(catalog, spec).withColumn("base_name", snake_case_col(F.col("key")))
    same_name = Window.partitionBy("event_name", "base_name")
    overrides = spec.type_overrides
    if overrides:
        type_map = F.create_map(*[x for k, t in overrides.items() for x in (F.lit(k), F.lit(t))])
        column_type = F.coalesce(F.try_element_at(type_map, F.col("key")), F.lit("string"))
    else:
        column_type = F.lit("string")
    return ordered.select(
        "event_name",
        "position",
        "key",
        "value_type",
        F.when(
            F.count("*").over(same_name) > 1,
            F.concat(
                F.col("base_name"),
                F.lit("_"),
                (F.row_number().over(same_name.orderBy("position")) - 1).cast("string"),
            ),
        )
        .otherwise(F.col("base_name"))
        .alias("column_name"),
        column_type.alias("column_type"),
    )


def collect_manifest(manifest: DataFrame) -> dict[str, list[ParamColumn]]:
    """Bring the manifest to the driver as ``{event_name: [ParamColumn, ...]}`` in order.

    The manifest holds one row per parameter column, so its size is that of the schema, not
    of the data. Raises when two columns of one event still share a name.
    """
    out: dict[str, list[ParamColumn]] = {}
    for r in sorted(manifest.collect(), key=lambda r: (r.event_name, r.position)):
        out.setdefault(r.event_name, []).append(
            ParamColumn(r.position, r.key, r.value_type, r.column_name, r.column_type)
        )
    for event, cols in out.items():
        names = [c.column_name for c in cols]
        clashes = sorted({n for n in names if names.count(n) > 1})
        if clashes:
            raise ValueError(f"event {event!r} has parameter columns sharing a name: {clashes}")
    return out


def audit_param_drift(catalog: DataFrame, spec: LoaderSpec) -> DataFrame:
    """Catalogued keys that the settings neither allow nor ignore, over all events.

    The allow-list wins over the ignore list; a pinned key that is catalogued but not
    allowed is reported. Returns one ``key`` column.
    """
    known = sorted(set(spec.allowed_params) | set(spec.ignored_params))
    keys = catalog.select("key").distinct()
    if not known:
        return keys
    return keys.join(F.broadcast(_listing(catalog, [(k,) for k in known], "key string")), "key", "left_anti")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog keys listed more than once for an event, with the slot the jobs read."""
    return (
        catalog.groupBy("event_name", "key")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("value_type").alias("slots"),
            F.max_by("value_type", "line_no").alias("chosen_slot"),
        )
        .where(F.col("lines") >= 2)
    )


def snake_case_columns(catalog: DataFrame) -> DataFrame:
    """Each distinct catalog key with the column name it turns into before suffixing."""
    keys = catalog.select("key").distinct()
    return keys.select("key", snake_case_col(F.col("key")).alias("column_name"))
