"""Strict typing of dynamically typed JSON values held in a VARIANT column.

A payload is parsed once with ``try_parse_json`` (null on malformed text and
on repeated keys).  Each field is then tested on its JSON type before it is
read, so a JSON string never passes as a number, ``true`` never becomes 1.0
and ``1e999`` (infinity) is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal numeral, optionally signed, optional fraction and exponent;
# the only text a numeric string may hold (after trimming).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text) -> Column:
    """Parse JSON text to VARIANT; null when malformed or a key repeats."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str | None = None) -> Column:
    """JSON type name of the value at ``path``: OBJECT<..>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, ARRAY<..>, VOID (JSON null); SQL null when
    absent."""
    target = v if path is None else field(v, path)
    return F.schema_of_variant(target)


def is_object(v: Column, path: str | None = None) -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).rlike(_NUMBER_TYPE), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_parsed_object(text: Column, v: Column) -> Column:
    """True when ``text`` parsed (``v`` not null) and is a JSON object.

    A text that parses and whose first non-blank character is '{' can only
    be an object; this avoids deriving the schema of a whole payload.
    """
    return v.isNotNull() & F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def finite_number(v: Column, path: str) -> Column:
    """The value as a double if it is a finite JSON number, else null."""
    d = F.try_variant_get(v, path, "double")
    ok = is_number(v, path) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(ok, d)


def numeric_or_text(v: Column, path: str) -> Column:
    """A finite JSON number, or a string that trimmed is a decimal numeral
    with a finite value; anything else (booleans, 'NaN', '1d', '', 1e999,
    objects) is null."""
    s = F.trim(F.try_variant_get(v, path, "string"))
    parsed = s.try_cast("double")
    text_ok = is_string(v, path) & s.rlike(DECIMAL_TEXT) & (F.abs(parsed) != F.lit(float("inf")))
    return F.coalesce(finite_number(v, path), F.when(text_ok, parsed))


def integral_number(v: Column, path: str) -> Column:
    """A JSON number with no fractional part (3 and 3.0 count), as bigint."""
    d = finite_number(v, path)
    return F.when(d == F.floor(d), F.try_variant_get(v, path, "decimal(38,0)").try_cast("bigint"))


def truthy_text(v: Column, path: str) -> Column:
    """The value as text if it is JavaScript-truthy, else null.

    Missing, null, '', 0 and false are falsy.  Integral numbers print
    without decimals; other scalars print as their JSON text.
    """
    t = json_type(v, path)
    s = F.try_variant_get(v, path, "string")
    d = F.try_variant_get(v, path, "double")
    integral = (d == F.floor(d)) & (F.abs(d) < F.lit(1e21))
    number_text = F.when(integral, F.try_variant_get(v, path, "decimal(38,0)").cast("string")) \
        .otherwise(d.cast("string"))
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.when(s != "", s))
        .when(t == "BOOLEAN", F.when(s == "true", F.lit("true")))
        .when(t.rlike(_NUMBER_TYPE), F.when(d != 0, number_text))
        .otherwise(F.to_json(field(v, path)))
    )


# Two-stage typing: extract each field's JSON type, text and double once in a
# lower projection, then apply the rules to those plain columns.  Spark keeps
# a projection apart when its expensive expressions are used more than once,
# so each variant lookup runs once per row.

def extract(v: Column, path: str, prefix: str) -> list[Column]:
    """Columns ``{prefix}_t`` (type name) and ``{prefix}_s`` (text) of the
    value at ``path``; a number's double is cast from its text, which is
    cheaper than a second typed lookup."""
    f = field(v, path)
    return [F.schema_of_variant(f).alias(f"{prefix}_t"),
            F.try_variant_get(v, path, "string").alias(f"{prefix}_s")]


class Extracted:
    """Rules over the extracted columns of one field."""

    def __init__(self, prefix: str):
        self.t = F.col(f"{prefix}_t")
        self.s = F.col(f"{prefix}_s")
        self.d = F.when(self.t.rlike(_NUMBER_TYPE), self.s.try_cast("double"))

    def is_number(self) -> Column:
        return F.coalesce(self.t.rlike(_NUMBER_TYPE), F.lit(False))

    def is_string(self) -> Column:
        return F.coalesce(self.t == F.lit("STRING"), F.lit(False))

    def is_object(self) -> Column:
        return F.coalesce(self.t.startswith("OBJECT"), F.lit(False))

    def finite_number(self) -> Column:
        ok = self.is_number() & ~F.isnan(self.d) & (F.abs(self.d) != F.lit(float("inf")))
        return F.when(ok, self.d)

    def numeric_or_text(self) -> Column:
        s = F.trim(self.s)
        parsed = s.try_cast("double")
        text_ok = self.is_string() & s.rlike(DECIMAL_TEXT) & (F.abs(parsed) != F.lit(float("inf")))
        return F.coalesce(self.finite_number(), F.when(text_ok, parsed))

    def integral_number(self) -> Column:
        d = self.finite_number()
        return F.when(d == F.floor(d), self.s.try_cast("decimal(38,0)").try_cast("bigint"))

    def truthy_text(self) -> Column:
        t, s, d = self.t, self.s, self.d
        integral = (d == F.floor(d)) & (F.abs(d) < F.lit(1e21))
        number_text = F.when(integral, s.try_cast("decimal(38,0)").cast("string")).otherwise(d.cast("string"))
        return (
            F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t == "STRING", F.when(s != "", s))
            .when(t == "BOOLEAN", F.when(s == "true", F.lit("true")))
            .when(t.rlike(_NUMBER_TYPE), F.when(d != 0, number_text))
            .otherwise(s)
        )
