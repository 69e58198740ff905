"""Typed records from text lines shaped ``(a,b,c)``, ``a, b, c`` or ``word n``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_records(lines: DataFrame, schema: T.StructType, sep: str = ",", strip_parens: bool = False, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split each line at ``sep`` (a regex) into the fields of ``schema``; returns ``(rows, quarantine)``.

    Surrounding white space of each field is trimmed, parentheses around the
    whole line are removed when ``strip_parens`` is set, an empty field is
    NULL, and a line with the wrong number of fields or a field that does not
    cast goes to quarantine. Works on batch and streaming lines alike.
    """
    text = F.col(value)
    if strip_parens:
        text = F.regexp_replace(F.trim(text), r"^\((.*)\)$", "$1")
    parts = F.split(text, sep, -1)
    d = lines.select(F.col(value).alias("_raw"), parts.alias("_f"))
    ok = F.size("_f") == len(schema.fields)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.trim(F.col("_f")[i])
        typed = F.when(raw == "", None).otherwise(raw.try_cast(f.dataType))
        ok = ok & ((raw == "") | typed.isNotNull())
        cols.append(typed.cast(f.dataType).alias(f.name))
    d = d.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return d.where("_ok").select(*cols), d.where(~F.col("_ok")).select(F.col("_raw").alias("raw"))
