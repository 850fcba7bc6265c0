"""Column and DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it, even inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal via JSON, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is evaluated once per row because Catalyst never inlines a generator into a downstream filter.
    """
    expanded = F.inline(F.array(struct_col))
    return df.drop(*df.select(expanded).columns).select("*", expanded)
