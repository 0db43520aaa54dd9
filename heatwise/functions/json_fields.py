"""Strict reading of JSON text: whole texts only, and values by their JSON kind.

``from_json`` with plain column types is lenient: it takes single quotes, ignores what follows
the first value and turns numbers into text. Reading the wanted fields as variants keeps the kind
of every value, the bare tokens ``NaN`` and ``Infinity`` included, which count as numbers. Of a
key that an object repeats, the last value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
_STRICT = {"allowSingleQuotes": "false"}
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL)"


def computed_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Adds ``column`` so that later steps read its value. The optimizer copies the formula of a
    plain column into every expression and filter over it, but never through a generator."""
    return df.select("*", F.explode_outer(F.array(column)).alias(name))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def record_type(fields: Sequence[str]) -> str:
    """The type of a struct that keeps each of the fields as a variant."""
    return f"struct<{', '.join(f'`{name}` variant' for name in fields)}>"


def json_object(text: Column, fields: Sequence[str]) -> Column:
    """The given fields as a struct of variants when all of the text is one JSON object, else null."""
    body = _trimmed(text)
    # The added element shows that the parser came to the end of the text.
    items = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"array<{record_type(fields)}>", _STRICT)
    whole = F.filter(F.array(items), lambda found: F.size(found) == 2)
    return F.when(body.startswith("{") & body.endswith("}"), F.get(F.get(whole, 0), 0))


def json_objects(text: Column, fields: Sequence[str]) -> Column:
    """The objects as structs of variants when all of the text is one JSON array of objects, else null."""
    body = _trimmed(text)
    arrays = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), f"array<array<{record_type(fields)}>>", _STRICT)
    whole = F.filter(F.array(arrays), lambda found: (F.size(found) == 2) & F.forall(found[0], lambda item: item.isNotNull()))
    return F.when(body.startswith("[") & body.endswith("]"), F.get(F.get(whole, 0), 0))


def _value(value: Column, kind: str, type_name: str) -> Column:
    return F.when(F.schema_of_variant(value).rlike(kind), F.try_variant_get(value, "$", type_name))


def text_field(value: Column) -> Column:
    """The field's value when it is a JSON string, else null."""
    return _value(value, "^STRING$", "string")


def number_field(value: Column) -> Column:
    """The field's value as a double when it is a JSON number, else null."""
    return _value(value, _NUMBER, "double")


def integer_field(value: Column) -> Column:
    """The field's value when it is a JSON integer of 64 bits, else null."""
    return _value(value, "^BIGINT$", "bigint")
