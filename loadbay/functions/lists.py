"""List, set and dict idioms as column expressions.

Positions count from 0, and negative ones from the end. Where a plain list would raise an error
these give null, so that one odd row doesn't stop a job.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    array_sort,
    arrays_zip,
    coalesce,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    nullif,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

Mapper = Callable[[Column], Column]


def in_range(items: Column, position: Column) -> Column:
    """Whether ``items[position]`` exists; never null."""
    length = array_size(items)
    return coalesce((position >= -length) & (position < length), lit(False))


def item_at(items: Column, position: Column) -> Column:
    """``items[position]``."""
    return get(items, _normalize_index(items, position))


def list_slice(
    items: Column, start: Column | None = None, stop: Column | None = None
) -> Column:
    """``items[start:stop]``, where a bound may be left out or null."""
    length = array_size(items)

    def clamped(bound: Column | None, default: Column) -> Column:
        given = (
            default
            if bound is None
            else coalesce(_normalize_index(items, bound), default)
        )
        return greatest(least(given, length), lit(0))

    first = clamped(start, lit(0))
    end = clamped(stop, length)
    return F.slice(items, first + 1, greatest(end - first, lit(0)))


def delete_at(items: Column, position: Column) -> Column:
    """The list after ``del items[position]``; unchanged if there is no such position."""
    doomed = _normalize_index(items, position)
    return F.filter(items, lambda _, place: ~place.eqNullSafe(doomed))


def index_of(items: Column, value: Column) -> Column:
    """``items.index(value)``."""
    return (nullif(array_position(items, value), lit(0)) - 1).cast("int")


def to_set(items: Column) -> Column:
    """The distinct elements in ascending order, with null last."""
    return array_sort(array_distinct(items))


def zip_shortest(**lists: Column) -> Column:
    """``zip`` of two or more lists, as structs with one field per keyword."""
    zipped = arrays_zip(*(items.alias(name) for name, items in lists.items()))
    return F.slice(zipped, 1, least(*(array_size(items) for items in lists.values())))


def split_chars(text: Column) -> Column:
    """``list(text)``: one string per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def half_open_range(start: Column, stop: Column) -> Column:
    """``list(range(start, stop))``; null if that is empty."""
    return when(start < stop, sequence(start.cast("int"), stop.cast("int") - 1))


def dict_items(items: Column, key: Mapper, value: Mapper) -> Column:
    """``{key(x): value(x) for x in items}.items()`` as structs, skipping null keys.

    A repeated key keeps the place of its first item and the value of its last. Sorting
    finds the repeats, so a long list costs no more than its sort.
    """

    def entry(item: Column, place: Column) -> Column:
        return struct(
            key(item).alias("key"), place.alias("place"), value(item).alias("value")
        )

    def distinct_keys(by_key: Column) -> Column:
        def ends_of_keys(step: int) -> Column:
            return F.filter(
                by_key, lambda e, i: ~e.key.eqNullSafe(get(by_key, i + step).key)
            )

        def merge(first: Column, last: Column) -> Column:
            return struct(first.place.alias("place"), last.alias("last"))

        return sort_array(zip_with(ends_of_keys(-1), ends_of_keys(1), merge))

    entries = sort_array(F.filter(transform(items, entry), lambda e: e.key.isNotNull()))
    merged = transform(array(entries), distinct_keys)[0]
    return transform(merged, lambda e: e["last"].dropFields("place"))


def to_dict(items: Column, key: Mapper, value: Mapper) -> Column:
    """``{key(x): value(x) for x in items}`` as a map, skipping null keys."""
    return map_from_entries(dict_items(items, key, value))


def flatten(lists: Column) -> Column:
    """The elements of all inner lists in order, skipping inner lists that are null."""
    return F.flatten(array_compact(lists))


def square(number: Column) -> Column:
    """The exact square of a 32-bit integer."""
    return number.cast("bigint") * number


def _normalize_index(items: Column, position: Column) -> Column:
    position = position.cast("int")
    return when(position < 0, position + array_size(items)).otherwise(position)
