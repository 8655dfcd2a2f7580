"""Record schemas that a topic has carried, and how they depart from the telemetry contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter import schema as S
from fleetmeter.functions.rows import keep_rows
from fleetmeter.sources.messages import NOT_JSON, decode_messages


def _json_type(kind: Column, text: Column) -> Column:
    """Name of a JSON type, from the parsed value's type and, for numbers, its text."""
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
            .when(text.rlike("^-?[0-9]+$"), "integer").otherwise("number"))


def topic_schemas(messages: DataFrame) -> DataFrame:
    """One row per distinct set of top-level fields and their JSON types, with its messages and period."""
    fields = F.try_variant_get(F.col("_j"), "$", "map<string,variant>")
    decoded = decode_messages(messages, {"fields": F.transform_values(fields, lambda k, v: F.schema_of_variant(v))})
    known = keep_rows(decoded, F.col("reason").isNull() | (F.col("reason") != NOT_JSON), ["publish_ts", "reason", "msg_value", "fields"])
    texts = F.from_json("msg_value", "map<string,string>")
    typed = known.withColumn("texts", texts).withColumn("names", F.sort_array(F.map_keys("fields")))
    text = F.array_join(F.transform("names", lambda n: F.concat(
        n, F.lit(":"), _json_type(F.element_at("fields", n), F.element_at("texts", n)))), ",")
    contract, required = (F.array(*[F.lit(c) for c in sorted(names)]) for names in (S.TELEMETRY_COLUMNS, S.REQUIRED_FIELDS))
    return typed.select("publish_ts", "reason", "names", text.alias("schema_text")).groupBy("schema_text").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("conforming_messages"),
        F.min("publish_ts").alias("first_publish_ts"), F.max("publish_ts").alias("last_publish_ts"), F.first("names").alias("names"),
    ).select("schema_text", "messages", "conforming_messages", "first_publish_ts", "last_publish_ts",
             F.array_except("names", contract).alias("unknown_fields"), F.array_except(required, "names").alias("missing_fields"))
