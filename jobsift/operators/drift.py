"""Schema drift of landed JSON records: which keys and value types each month brings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import is_hidden
from jobsift.operators.landing import utc_day

# JSON type of a value by the beginning of its variant type; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _typed_keys(record: Column) -> Column:
    """Entries of a JSON object with their values as variants; NULL for anything else."""
    return F.map_entries(F.from_json(record, "map<string, variant>"))


def record_key_types(landings: DataFrame, body_col: str = "body") -> DataFrame:
    """``month, key, json_type`` for each top-level key of each record; a repeated key's last value counts.

    An object is one record, an array one per object in it; of several values in a body only the first
    counts. Empty and broken bodies have none.
    """
    bodies = landings.where(~is_hidden("path")).select(F.trunc(utc_day("modified_at"), "month").alias("month"), F.col(body_col).alias("body"))
    elements = F.coalesce(F.from_json("body", "array<string>"), F.array("body"))
    records = bodies.select("month", F.explode(elements).alias("record")).select("month", _typed_keys(F.col("record")).alias("entries"))
    last = F.filter("entries", lambda e, i: ~F.exists(F.slice("entries", i + 2, F.size("entries")), lambda later: later["key"] == e["key"]))
    values = records.select("month", F.inline(last))
    kind = F.expr("coalesce(schema_of_variant(value), 'VOID')")
    json_type = F.lit("number")
    for begin, name in JSON_TYPES.items():
        json_type = F.when(kind.startswith(begin), name).otherwise(json_type)
    return values.select("month", "key", json_type.alias("json_type"))


def schema_drift(landings: DataFrame, body_col: str = "body") -> DataFrame:
    """``month, key, json_type, records, change`` for each key and type that occur together in a month.

    ``change`` is 'new key' if no earlier month has the key, 'new type' if none has it with this type, else NULL.
    """
    counts = record_key_types(landings, body_col).groupBy("month", "key", "json_type").agg(F.count("*").alias("records"))
    first = lambda *by: F.min("month").over(Window.partitionBy(*by)) == F.col("month")
    change = F.when(first("key"), "new key").when(first("key", "json_type"), "new type")
    return counts.select("month", "key", "json_type", "records", change.alias("change"))
