"""Reading numbers out of JSON tariff attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant value types that count as a number: JSON numbers, or a string that
# holds a decimal number. Booleans, objects, arrays and JSON null do not.
_NUMERIC_OR_TEXT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE|STRING)"


def parse_attributes(text: Column) -> Column:
    """JSON text to a variant; unparsable text or NULL gives NULL."""
    return F.try_parse_json(text)


def json_decimal(variant: Column, key: str, precision: int, scale: int) -> Column:
    """The number under ``key``, rounded half up to the scale.

    Absent keys, JSON null, non-numeric strings, other JSON types and values
    too large for the type all give NULL.
    """
    value = F.variant_get(variant, f"$.{key}", "variant")
    as_number = F.try_variant_get(variant, f"$.{key}", f"decimal({precision},{scale})")
    return F.when(F.schema_of_variant(value).rlike(_NUMERIC_OR_TEXT), as_number)


def is_json_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
