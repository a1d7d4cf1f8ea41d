"""Strict JSON handling for metadata and event payloads.

A text is a usable JSON value when it is exactly one JSON value (any kind,
arrays and scalars included) with nothing but whitespace around it, and no
object in it repeats a key. Spark's parser stops after the first value and
ignores what follows, so the text is also parsed inside two wrappers, as the
single element of an array and as the value of an object member: any trailing
content breaks one of the two. All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_is_usable(text) -> Column:
    """True when a text is exactly one valid JSON value with no repeated object key."""
    text = _col(text)
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(as_element, "$", "array<variant>")) == 1
    return F.coalesce(single & as_member.isNotNull(), F.lit(False))


def strict_json(text) -> Column:
    """Variant of a JSON text, or null when the text is null, not one valid value, or repeats a key.

    A JSON ``null`` text gives a variant holding JSON null, not SQL null.
    """
    text = _col(text)
    return F.when(json_is_usable(text), F.try_parse_json(text))


def normalized_json(text) -> Column:
    """The JSON value of a text, re-serialized compactly; null when unusable."""
    return F.to_json(strict_json(text))


def _without_exponent(text: Column) -> Column:
    """Plain decimal of a number written as ``-1.25E-7``: its digits with the point moved and zeros filled in."""

    def part(k: int) -> Column:
        return F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+?)0*E(-?[0-9]+)$", k)

    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    places = part(4).try_cast("int") + 1
    filled = F.rpad(digits, F.greatest(places, F.length(digits)), "0")
    large = F.concat_ws(".", F.substring(filled, F.lit(1), places), F.nullif(F.substring(filled, places + 1, F.length(filled)), F.lit("")))
    return F.concat(part(1), F.when(places > 0, large).otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -places), digits)))


def _plain_text(node: Column, kind: Column) -> Column:
    """Text of a variant, where a number written with an exponent becomes a plain decimal, however large or small."""
    text = F.try_variant_get(node, "$", "string")
    plain = F.when(text.contains("E"), _without_exponent(text)).otherwise(F.regexp_replace(text, r"\.0$", ""))
    return F.when(kind.isin("DOUBLE", "FLOAT"), plain).otherwise(text)


def json_scalar_text(value, path: str) -> Column:
    """Text of a string or number at a JSON path of a variant; null for anything else.

    Numbers are given in plain decimal, strings unchanged in case and spaces.
    """
    node = F.try_variant_get(_col(value), path, "variant")
    kind = F.schema_of_variant(node)
    is_scalar = (kind == "STRING") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_scalar, _plain_text(node, kind))


def json_text(value, path: str) -> Column:
    """Text of the JSON value at a path: strings unchanged, numbers in plain decimal, other values as JSON.

    Null when the path is absent or holds JSON null.
    """
    node = F.try_variant_get(_col(value), path, "variant")
    return _plain_text(node, F.schema_of_variant(node))
