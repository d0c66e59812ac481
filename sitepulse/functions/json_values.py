"""Expressions over JSON values held as Spark variants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON number (decimals also carry precision and scale).
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_json_text(text) -> Column:
    """A text that is exactly one JSON value as a variant, else null.

    The parser stops at the end of the first value, so the text is parsed as the
    first of two list elements.  The second is a digest of the text, which the
    text can't hold itself: it stands in its place only if nothing else does.
    """
    text = _col(text)
    digest = F.hex(F.xxhash64(text))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return _once(both, lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == digest, F.try_variant_get(v, "$[0]", "variant")))


def parse_json_object(text) -> Column:
    """A text that is exactly one JSON object as a map of variants in the order of the text, else null.

    As in :func:`parse_json_text`, whatever else the text holds shows beside the
    digest: as a further list element, a further member or a missing end.
    """
    text = _col(text)
    digest = F.hex(F.xxhash64(text))
    framed = F.from_json(F.concat(F.lit('{"'), digest, F.lit('":['), text, F.lit('],"end":[]}')), "map<string,array<map<string,variant>>>")
    return _once(framed, lambda m: F.when((F.size(m) == 2) & F.map_contains_key(m, F.lit("end")) & (F.size(m[digest]) == 1),
                                          F.get(m[digest], 0)))


def is_json_number(v) -> Column:
    """True when a variant holds a JSON number (not a boolean or numeric text)."""
    kind = F.schema_of_variant(_col(v))
    return F.coalesce(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.lit(False))


def json_string(v) -> Column:
    """A variant's text when it holds JSON text, else null (numbers are not cast)."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_number(v) -> Column:
    """A variant's number as double when it holds a JSON number, else null."""
    v = _col(v)
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def json_member(v, path: str) -> Column:
    """The member at a JSON path as a variant, null when absent."""
    return F.try_variant_get(_col(v), path, "variant")


def value_type(v) -> Column:
    """Declared data type of a property value.

    A number without fractional part is ``integer`` (``1``, ``1.0``, ``1e3``),
    any other number ``double``, ``true``/``false`` ``boolean``, and anything
    else ``string``: text, JSON null, a missing value, lists and objects.
    """
    v = _col(v)
    # a decimal is judged by its digits: as a double it could round to a whole number
    whole = (F.when(F.schema_of_variant(v).startswith("DECIMAL"), F.to_json(v).rlike(r"^-?\d+(\.0+)?\z"))
             .otherwise(F.try_variant_get(v, "$", "double") % 1 == 0))
    return (F.when(is_json_number(v), F.when(whole, F.lit("integer")).otherwise(F.lit("double")))
            .when(F.schema_of_variant(v) == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("string")))


def json_text(v) -> Column:
    """A variant as JSON text: JSON null gives 'null', a missing value SQL null."""
    return F.to_json(_col(v))


def member_text(v, name: str) -> Column:
    """A text member of a JSON object, null when absent, JSON null or not an object."""
    return F.try_variant_get(_col(v), f"$.{name}", "string")


def attribute_time(v) -> Column:
    """Reported time of an attribute: observedAt, else modifiedAt, else createdAt, else ''.

    A member that is JSON null counts as absent; the text is returned as stored.
    """
    v = _col(v)
    return F.coalesce(member_text(v, "observedAt"), member_text(v, "modifiedAt"),
                      member_text(v, "createdAt"), F.lit(""))
