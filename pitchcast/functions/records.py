"""Open JSON records as ``map<string, variant>`` columns.

Feed lines carry any keys, so records are kept as maps of variants: values keep
their JSON type (number, string, object, null) through merging, tagging and
re-encoding, and every step stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,variant>"
BOM = "\ufeff"
END_MARK = "#end"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_record() -> Column:
    return F.create_map().cast(RECORD_TYPE)


def strict_object(text: Column | str) -> Column:
    """Parse text that is exactly one JSON object, white space around it aside, into a
    record; anything else, ``NaN`` and repeated keys included, gives null.

    The text is parsed as the first element of an array that ends with a mark, so text
    after the object either breaks the array or makes it longer.
    """
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',"{END_MARK}"]'))
    parsed = F.try_parse_json(wrapped).try_cast("array<variant>")
    return F.transform(F.array(parsed), lambda a: F.when(
        (F.size(a) == 2) & (F.try_variant_get(F.get(a, F.lit(1)), "$", "string") == END_MARK),
        F.get(a, F.lit(0)).try_cast(RECORD_TYPE)))[0]


def without_bom(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.startswith(F.lit(BOM)), t.substr(F.lit(2), F.length(t))).otherwise(t)


def text_value(value: Column) -> Column:
    """A variant's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.try_variant_get(value, "$", "string"))


def expand_message(record: Column | str, field: str = "message") -> Column:
    """Merge the keys of a string field holding a JSON object into the record,
    overwriting; the field itself stays. Other records are unchanged."""
    r = _col(record)
    inner = strict_object(text_value(r[field]))
    inner_or_empty = F.coalesce(inner, empty_record())
    merged = F.map_zip_with(r, inner_or_empty, lambda k, mine, theirs: F.when(
        F.map_contains_key(inner_or_empty, k), theirs).otherwise(mine))
    return F.when(inner.isNotNull(), merged).otherwise(r)


def with_default(record: Column | str, key: str, value: Column) -> Column:
    """Add ``key`` with a text value unless the record already has the key."""
    r = _col(record)
    added = F.map_concat(r, F.create_map(F.lit(key), value.cast("variant")))
    return F.when(F.map_contains_key(r, F.lit(key)), r).otherwise(added)


def drop_keys(record: Column | str, keys: list[str]) -> Column:
    dropped = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(_col(record), lambda k, v: ~F.array_contains(dropped, k))


def failure_record(text: Column | str, tag: str = "_jsonparsefailure") -> Column:
    """``{"message": text, "tags": [tag]}`` for a line that is not a JSON object."""
    return F.create_map(
        F.lit("message"), _col(text).cast("variant"),
        F.lit("tags"), F.parse_json(F.lit(f'["{tag}"]')))


def has_tag(record: Column | str, tag: str = "_jsonparsefailure") -> Column:
    """True when the record's ``tags`` array holds ``tag``."""
    tags = F.try_variant_get(_col(record)["tags"], "$", "array<string>")
    return F.coalesce(F.array_contains(tags, F.lit(tag)), F.lit(False))


def encode(record: Column | str) -> Column:
    """The record as JSON text, null values kept."""
    return F.to_json(_col(record))
