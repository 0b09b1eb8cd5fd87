"""Header-map expressions: lookups, value tests, enrichment and rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def header(headers: Column, key: str) -> Column:
    """Value of ``key`` (exact, case-sensitive); NULL if absent or no map."""
    return F.try_element_at(headers, F.lit(key))


def has_keys(headers: Column, keys) -> Column:
    """True when the map holds every key in ``keys``; NULL maps give False."""
    cond = None
    for key in keys:
        c = F.map_contains_key(headers, F.lit(key))
        cond = c if cond is None else (cond & c)
    return F.coalesce(cond, F.lit(False))


def has_value(headers: Column, value: str) -> Column:
    """True when some header value equals ``value`` whole and case-sensitively.

    The key holding it does not matter.  ``array_contains`` is NULL for a miss
    when the map holds a NULL value, hence the coalesce.
    """
    return F.coalesce(F.array_contains(F.map_values(headers), F.lit(value)), F.lit(False))


def set_entries(headers: Column, entries) -> Column:
    """Write ``entries`` (key, column) into the map, replacing same-name keys.

    A NULL map counts as empty.  A NULL entry value leaves any existing entry
    untouched; all other entries stay as they were.
    """
    base = F.coalesce(headers, _empty_map())
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in entries])
    present = F.filter(pairs, lambda e: e["value"].isNotNull())
    new_keys = F.transform(present, lambda e: e["key"])
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(new_keys, k))
    return F.map_concat(kept, F.map_from_entries(present))


def render_sorted(headers: Column) -> Column:
    """``k1=v1, k2=v2`` with entries sorted by key in code-point order.

    NULL values print as ``null``; a NULL or empty map gives ''.  Keys are
    unique, so sorting the (key, value) structs sorts by key alone.
    """
    entries = F.array_sort(F.map_entries(F.coalesce(headers, _empty_map())))
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null")))),
        ", ",
    )
