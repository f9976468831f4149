"""Strict parsing of numbers held as text, and JSON values that may be numbers or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional minus sign and digits, nothing else.
WHOLE_NUMBER = r"^-?[0-9]+\z"
# Plain decimal: optional minus sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_whole_number(text: Column) -> Column:
    return F.coalesce(text.rlike(WHOLE_NUMBER), F.lit(False))


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Text of a whole number as an integer type; null for anything else or overflow."""
    return F.when(is_whole_number(text), text.try_cast(type_name))


def parse_plain_decimal(text: Column, type_name: str = "decimal(35,2)") -> Column:
    """Plain decimal text as ``type_name`` (rounded half up); null for anything else."""
    return F.when(is_plain_decimal(text), text.try_cast(type_name))


def json_number_or_text(value: Column, type_name: str = "double") -> Column:
    """A VARIANT value that is a JSON number, or text holding a plain decimal, as ``type_name``.

    Booleans, objects, arrays and other text give null.
    """
    kind = F.schema_of_variant(value)
    numeric = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(numeric, F.try_variant_get(value, "$", type_name))
        .when((kind == "STRING") & is_plain_decimal(as_text), as_text.try_cast(type_name))
    )


def json_whole_number(value: Column, type_name: str = "bigint") -> Column:
    """A VARIANT value that is a JSON whole number fitting ``type_name``; else null."""
    kind = F.schema_of_variant(value)
    whole = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$")
    return F.when(whole, F.try_variant_get(value, "$", type_name))


def json_whole_numbers(value: Column) -> Column:
    """A VARIANT value that is a JSON array of whole numbers, as an array; null for anything else."""
    numbers = F.try_variant_get(value, "$", "array<bigint>")
    return F.when(F.schema_of_variant(value).isin("ARRAY<BIGINT>", "ARRAY<VOID>") & F.forall(numbers, lambda n: n.isNotNull()), numbers)


def json_text(value: Column) -> Column:
    """A VARIANT value that is JSON text; null for any other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_boolean(value: Column) -> Column:
    """A VARIANT value that is a JSON boolean; null for any other kind."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def whole_json(text: Column) -> Column:
    """Text parsed as the VARIANT array ``[value, 1]``; :func:`is_json_object` tells whether nothing else stood there.

    A parser stops at the end of the first value, so text after it would go unnoticed without the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",1]")))


def is_json_object(whole: Column) -> Column:
    """Whether text parsed by :func:`whole_json` is one JSON object and nothing more."""
    kind = F.schema_of_variant(F.try_variant_get(whole, "$[0]", "variant"))
    end, more = [F.try_variant_get(whole, f"$[{i}]", "variant") for i in (1, 2)]
    return F.coalesce(kind.startswith("OBJECT") & (F.to_json(end) == "1") & more.isNull(), F.lit(False))


# Doubles read from decimal text are summed as decimals, so a total does not depend on the
# order in which partitions combine.
EXACT_SUM_TYPE = "decimal(38,12)"


def stable_sum(value: Column) -> Column:
    """Sum of a double column (null when all null), in decimal where that holds every value exactly, else in doubles."""
    exact = value.try_cast(EXACT_SUM_TYPE)
    fits = F.bool_and(value.isNull() | F.coalesce(exact.cast("double") == value, F.lit(False)))
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(value))


def stable_avg(value: Column) -> Column:
    """Mean of a double column (null when all null), summed like :func:`stable_sum`."""
    return stable_sum(value) / F.nullif(F.count(value), F.lit(0))
