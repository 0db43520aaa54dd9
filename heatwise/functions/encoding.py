"""JSON text for readings, byte-compatible with Python's ``json.dumps`` defaults.

The message producer writes ``{"sensor_id": S, "temperature": T, "timestamp": TS,
"unit": "Celsius"}`` with ``", "`` and ``": "`` separators, non-ASCII escaped as \\uXXXX and
floats in their shortest round-trip form. Spark's ``to_json`` keeps non-ASCII text and
writes large or tiny doubles in Java's exponent form, so the text is built from
expressions here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's short escapes for control characters, as Python's encoder writes them.
SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"),
                 ("\b", "\\b"), ("\f", "\\f")]


def _escape_char(c: Column) -> Column:
    """One character as JSON text: short escapes, \\u00XX for other control characters and
    \\uXXXX (UTF-16 units, lower-case hex) for non-ASCII."""
    out = None
    for raw, esc in SHORT_ESCAPES:
        out = F.when(c == F.lit(raw), F.lit(esc)) if out is None else out.when(c == F.lit(raw), F.lit(esc))
    units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    escaped_units = F.regexp_replace(units, "(....)", "\\\\u$1")
    return out.when(F.ascii(c) < 32, escaped_units).when(c.rlike("^[\\x00-\\x7f]$"), c).otherwise(escaped_units)


def json_string(s: Column) -> Column:
    """A text column as a JSON string literal (with quotes), or ``null``."""
    plain = F.concat(F.lit('"'), s, F.lit('"'))
    careful = F.concat(
        F.lit('"'),
        F.array_join(F.transform(F.regexp_extract_all(s, F.lit("(?s)."), 0), _escape_char), ""),
        F.lit('"'),
    )
    needs_escape = s.rlike('[^\\x20-\\x7e]|["\\\\]')
    return F.when(s.isNull(), F.lit("null")).when(needs_escape, careful).otherwise(plain)


def json_number(x: Column) -> Column:
    """A double as Python's ``repr`` writes it: ``NaN``, ``Infinity``, ``12.5``, ``20.0``,
    ``1e+16``, ``1.5e-05``; ``null`` for null. The digits are the fewest that read back as the
    same double; Java 17 writes more for a few values, such as 2e23."""
    s = x.cast("string")
    short = F.length(F.regexp_replace(s, "[-.]", "")) < 17
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(s.contains("Infinity") | (~s.contains("E") & short), s)
        .otherwise(F.transform(F.array(_fewest_digits(x, s)), _number_layout)[0])  # the digits are sought once
    )


def _fewest_digits(x: Column, s: Column) -> Column:
    """The shortest scientific form that reads back as ``x``, of which ``s`` is one form."""
    forms = [F.format_string(f"%.{n}e", x) for n in range(17)]
    return F.coalesce(*[F.when(f.cast("double") == x, f) for f in forms], s)


def _number_layout(s: Column) -> Column:
    """Scientific notation as ``repr`` lays it out: positional from 1e-4 up to 1e16."""
    parts = r"^(-?)(\d)(?:\.(\d+))?[eE]\+?(-?\d+)$"
    sign = F.regexp_extract(s, parts, 1)
    d0 = F.regexp_extract(s, parts, 2)
    digits = F.concat(d0, F.regexp_replace(F.regexp_extract(s, parts, 3), "0+$", ""))
    e = F.regexp_extract(s, parts, 4).cast("int")
    nd = F.length(digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(e + 1 - nd, F.lit(0))), F.lit(".0"))
    split = F.concat(F.substring(digits, F.lit(1), e + 1), F.lit("."),
                     F.substring(digits, e + 2, F.lit(1_000)))
    positional = (
        F.when(e < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits))
        .when(nd <= e + 1, whole)
        .otherwise(split)
    )
    mantissa = F.when(nd > 1, F.concat(d0, F.lit("."), F.substring(digits, F.lit(2), F.lit(1_000)))).otherwise(d0)
    scientific = F.concat(mantissa, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
                          F.when(F.abs(e) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(e).cast("string"))
    plain = F.when((e >= -4) & (e < 16), positional).otherwise(scientific)
    return F.when(s.rlike(parts), F.concat(sign, plain)).otherwise(s)


def reading_message(sensor: Column, temperature: Column, timestamp: Column, unit: str = "Celsius") -> Column:
    """The JSON text of one reading message, fields in the producer's order."""
    return F.concat(
        F.lit('{"sensor_id": '), json_string(sensor),
        F.lit(', "temperature": '), json_number(temperature),
        F.lit(', "timestamp": '), json_string(timestamp),
        F.lit(', "unit": '), json_string(F.lit(unit)),
        F.lit("}"),
    )
