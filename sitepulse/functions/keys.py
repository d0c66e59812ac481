"""Attribute-name normalisation used to match loosely typed property requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(key) -> Column:
    """Normalised form of an attribute key.

    Deletes every ``_`` and digit, splits the rest into words at white space
    and punctuation, at each lower-to-upper case change and before the last
    capital of a capital run followed by a lower-case letter, then lower-cases
    the words and joins them with single spaces:
    ``relativeHumidity`` -> ``relative humidity``, ``CO2Level`` -> ``co level``,
    ``temperature_1`` -> ``temperature``, ``air-flow`` -> ``air flow``.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.regexp_replace(key, r"[_0-9]", "")
    text = F.regexp_replace(text, r"(\p{Ll})(\p{Lu})", "$1 $2")
    text = F.regexp_replace(text, r"(\p{Lu})(\p{Lu}\p{Ll})", "$1 $2")
    text = F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")
    return F.lower(F.trim(text))
