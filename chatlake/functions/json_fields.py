"""Reading fields of raw event envelopes, keeping absent apart from null.

Envelopes are parsed once into a VARIANT. `try_variant_get(v, path,
'variant')` is SQL NULL when the path is absent and a variant null when the
JSON says `null`, which is the distinction the flatten rules need; the JSON
text functions (`from_json`, `get_json_object`) merge the two.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


#: Follows an envelope when it is parsed, to show that the JSON value ends where the text does.
_END = "end of envelope"


def parse_envelope(text: Column) -> Column:
    """Envelope text as a VARIANT; NULL when it is not one valid JSON value.

    The JSON parser stops after the first value and ignores what follows. So the
    text is parsed as the first of two array elements, and counts only if the
    second one is the mark put behind it.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # A lambda's variable is computed once, however often it is used.
    whole = F.transform(F.array(parsed), lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


def member(v: Column, path: str) -> Column:
    """The value at `path` as a VARIANT; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def is_json_null(x: Column) -> Column:
    """True when the value is present and is JSON null."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def is_object(x: Column) -> Column:
    """True when the value is a JSON object (absent, null and other JSON
    values give False). Casting to a one-field struct only looks the field
    up, so this does not walk the object."""
    return F.coalesce(F.try_variant_get(x, "$", "struct<`_`:variant>").isNotNull(), F.lit(False))


def text(x: Column) -> Column:
    """A present value as text: strings exactly, other JSON as its JSON text."""
    return F.try_variant_get(x, "$", "string")


def is_absent(x: Column, null_as_absent: bool = False) -> Column:
    absent = x.isNull()
    return absent | is_json_null(x) if null_as_absent else absent


def field_or_default(v: Column, path: str, default, null_as_absent: bool = False) -> Column:
    """Text at `path`; `default` only when the key is absent, NULL when it is
    JSON null (or `default` too, with `null_as_absent`)."""
    x = member(v, path)
    return F.when(is_absent(x, null_as_absent), F.lit(default)).otherwise(text(x))


def field_state(v: Column, path: str) -> Column:
    """'absent', 'null' or 'value' for the member at `path`."""
    x = member(v, path)
    return (F.when(x.isNull(), F.lit("absent"))
            .when(is_json_null(x), F.lit("null"))
            .otherwise(F.lit("value")))


def only_strings(x: Column) -> Column:
    """True when `x` is a JSON array whose elements are all strings."""
    arr = F.try_variant_get(x, "$", "array<variant>")
    return F.coalesce(
        arr.isNotNull() & F.forall(arr, lambda e: F.schema_of_variant(e) == F.lit("STRING")),
        F.lit(False),
    )
