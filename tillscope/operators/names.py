"""One spelling for each branch, menu item, channel, payment method, waiter and city.

Tills and people write the same name with other blanks, capitals or accents, and
add kitchen notes to menu items. Spellings are compared on the distinct values of
the lines, so the work on text does not grow with the number of lines.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.shipping import ship_by_value
from tillscope.schema import DIMENSIONS
from tillscope.storage import materialize

ship_by_value(__name__)

#: Up to this many changed names are sent whole to every executor (some 100 bytes each).
BROADCAST_NAMES = 1_000_000


def spelling(value: Column, role: Column) -> Column:
    """The value with single blanks only, and for menu items without a note in brackets at the end."""
    plain = F.trim(F.regexp_replace(value, r"(?U)\s+", " "))
    noted = (role == "menu") & plain.endswith(")") & plain.contains("(")
    return F.when(noted, F.trim(F.substring_index(plain, "(", 1))).otherwise(plain)


def lookup_key(value: Column, role: Column) -> Column:
    """What names are looked up by: the value, or its spelling where it may hold a kitchen note.

    Notes make new values without end but few spellings, so there are few keys however many lines there are.
    """
    return F.when((role == "menu") & value.contains("("), spelling(value, role)).otherwise(value)


def same_name(spellings: Column) -> Column:
    """What all spellings of a name share: lower case in composed Unicode form."""

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v.lower()))

    return fold(spellings)


def unify_names(lines: DataFrame, roles: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Per ``role`` and distinct ``value``: its unified ``name`` and how many ``lines`` have the value.

    The name is the spelling with the most lines among those that differ only in
    capitals, accent encoding, blanks or kitchen notes; ties go to the smallest.
    """
    pairs = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("value")) for r in roles])
    # Stored, since Spark would otherwise fold the text of every line to drop nulls before it counts.
    counts = materialize(lines.select(F.inline(pairs)).groupBy("role", "value").agg(F.count(F.lit(1)).alias("lines")))
    spelt = counts.withColumn("_spelling", spelling(F.col("value"), F.col("role"))).withColumn("_same", same_name(F.col("_spelling")))
    names = (
        spelt.groupBy("role", "_same", "_spelling").agg(F.sum("lines").alias("_lines"))
        .groupBy("role", "_same").agg(F.min_by("_spelling", F.struct(-F.col("_lines"), F.col("_spelling"))).alias("name"))
    )
    return spelt.join(names, ["role", "_same"]).select("role", "value", "name", "lines")


def with_names(lines: DataFrame, names: DataFrame, roles: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``lines`` with every value of ``roles`` replaced by its name from :func:`unify_names` of these lines.

    Lines stay where they are: only the few keys whose name differs are sent to them.
    """
    named = names.select("role", lookup_key(F.col("value"), F.col("role")).alias("_key"), F.col("name").alias("_name"))
    changed = materialize(named.where(F.col("role").isin(*roles) & (F.col("_name") != F.col("_key"))).distinct())
    if changed.count() <= BROADCAST_NAMES:
        changed = F.broadcast(changed)
    out = lines
    for role in roles:
        own = changed.where(F.col("role") == role).drop("role")
        out = out.withColumn("_key", lookup_key(F.col(role), F.lit(role))).join(own, "_key", "left")
        out = out.withColumn(role, F.coalesce("_name", "_key")).drop("_name", "_key")
    return out.select(lines.columns)
