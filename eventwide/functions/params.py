"""Column expressions over the parameter bag, and the naming rule for parameter columns.

Everything here is a built-in Spark expression evaluated in the JVM; there is no Python UDF.
The bag is ``array<struct<key, value: struct<string_value, int_value, double_value>>>``.
Nothing makes its keys unique, so a lookup matches with ``filter`` rather than a map.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventwide.spec import SLOT_TYPES

PARAMS = "event_params"


def snake_case(key: str) -> str:
    """Column name of a parameter key: each ASCII capital becomes ``_`` + its lower case.

    ``adUnitId`` -> ``ad_unit_id``, ``Level`` -> ``_level``; every other character is kept.
    """
    return re.sub("[A-Z]", lambda m: "_" + m.group(0).lower(), key)


def snake_case_col(key: Column) -> Column:
    """``snake_case`` as a Spark expression, for keys held in a column."""
    return F.translate(
        F.regexp_replace(key, "([A-Z])", "_$1"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def matching_entries(key: str, params: Column | None = None) -> Column:
    """The bag entries whose key equals ``key`` exactly (NULL for a NULL bag)."""
    bag = F.col(PARAMS) if params is None else params
    return F.filter(bag, lambda p: p["key"] == F.lit(key))


def extract_param(key: str, slot: str, params: Column | None = None) -> Column:
    """Look up one key and read one slot of its value.

    A missing key, a NULL or empty bag, or an empty slot gives NULL. A key present more than
    once in one row fails the job: which of its values was meant cannot be known.
    """
    return read_slot(matching_entries(key, params), key, slot)


def read_slot(found: Column, key: str, slot: str) -> Column:
    """``extract_param`` over the already matched entries of ``key`` (see ``matching_entries``).

    Matching once and reading the result several times avoids evaluating the array filter
    once per use.
    """
    if slot not in SLOT_TYPES:
        raise ValueError(f"unknown slot {slot!r}; expected one of {sorted(SLOT_TYPES)}")
    return F.when(
        F.size(found) > 1,
        F.raise_error(
            F.format_string(
                "parameter %s occurs %s times in one event (event_timestamp %s)",
                F.lit(key),
                F.size(found),
                F.col("event_timestamp"),
            )
        ),
    ).otherwise(F.get(found, 0)["value"][slot])


def selected_params(keys: list[str], params: Column | None = None) -> Column:
    """The bag as a map from key to value, holding only ``keys``; built once per row.

    Looking keys up in it reads the bag once, however many columns are selected. A selected
    key present more than once fails the job (checked before the map is built, whatever the
    session's duplicate-key policy); repeats of other keys are ignored.
    """
    bag = F.col(PARAMS) if params is None else params
    wanted = sorted(set(keys))
    chosen = F.filter(bag, lambda p: p["key"].isin(wanted))
    names = F.transform(chosen, lambda p: p["key"])
    return F.when(
        F.size(chosen) != F.size(F.array_distinct(names)),
        F.raise_error(
            F.format_string(
                "a selected parameter occurs more than once in one event: %s (event_timestamp %s)",
                F.concat_ws(",", names),
                F.col("event_timestamp"),
            )
        ),
    ).otherwise(F.map_from_entries(chosen))


def strict_cast(value: Column, source_type: str, target_type: str, label: str) -> Column:
    """Cast ``value`` to ``target_type``, failing the job on a non-NULL value that cannot be cast.

    The check does not depend on the session's ANSI setting: a value silently turned into
    NULL would distort every table built from it.
    """
    if target_type == source_type:
        return value
    converted = value.try_cast(target_type)
    if target_type == "string":
        return converted
    return F.when(
        value.isNotNull() & converted.isNull(),
        F.raise_error(
            F.format_string(
                "cannot cast parameter %s value '%s' to %s", F.lit(label), value.cast("string"), F.lit(target_type)
            )
        ),
    ).otherwise(converted)


def cast_fails(value: Column, source_type: str, target_type: str) -> Column:
    """True where a non-NULL value cannot be cast to ``target_type``."""
    if target_type in (source_type, "string"):
        return F.lit(False)
    return value.isNotNull() & value.try_cast(target_type).isNull()


def param_column(
    key: str, slot: str, target_type: str, name: str, selected: Column | None = None
) -> Column:
    """One typed parameter column: the slot of the key's entry, strictly cast, named ``name``.

    ``selected`` may carry the row's map of selected parameters (``selected_params``); without
    it the key is looked up in the bag directly.
    """
    if slot not in SLOT_TYPES:
        raise ValueError(f"unknown slot {slot!r}; expected one of {sorted(SLOT_TYPES)}")
    value = extract_param(key, slot) if selected is None else selected[key][slot]
    return strict_cast(value, SLOT_TYPES[slot], target_type, key).alias(name)


def bag_keys(params: Column | None = None) -> Column:
    """The distinct keys of a bag (a key sent twice in one row counts once)."""
    bag = F.col(PARAMS) if params is None else params
    return F.array_distinct(F.transform(bag, lambda p: p["key"]))


def sent_slots(entry: Column) -> Column:
    """For one bag entry, the names of its non-NULL slots with their values as text.

    Returns ``array<struct<value_type, text>>``; an entry with every slot NULL gives an
    empty array.
    """
    value = entry["value"]
    slots = [
        F.when(
            value[slot].isNotNull(),
            F.struct(F.lit(slot).alias("value_type"), value[slot].cast("string").alias("text")),
        )
        for slot in SLOT_TYPES
    ]
    return F.filter(F.array(*slots), lambda s: s.isNotNull())
