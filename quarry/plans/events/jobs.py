"""Jobs over ``events`` (event_id, ts, user_id, event_type, value, props)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import read_table


def whole_object(text: Column) -> Column:
    """The VARIANT of a text that is one JSON object and nothing else, null for
    any other text; an object that names a key twice is none.

    Spark's parser stops after the first value and ignores what follows.  In
    an array as well as in an object, though, the text is only read to its end
    if nothing but white space follows the first value.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"_":'), text, F.lit("}")))
    single = F.try_variant_get(in_array, "$[1]", "variant").isNull() & in_object.isNotNull()
    value = F.try_variant_get(in_array, "$[0]", "variant")
    return F.when(single & F.schema_of_variant(value).startswith("OBJECT"), value)


def parsed_properties(events: DataFrame, text: str = "props") -> DataFrame:
    """``events`` with ``properties``, the parsed object, and ``malformed``,
    true if there is a text but no such object."""
    parsed = events.withColumn("properties", whole_object(F.col(text)))
    return parsed.withColumn("malformed", F.col("properties").isNull() & F.col(text).isNotNull())


def integer_property(properties: str, name: str) -> Column:
    """A field of the object as BIGINT; null unless it is written as a whole
    number within 64 bits."""
    value = F.try_variant_get(F.col(properties), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(F.col(properties), f"$.{name}", "bigint"))


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with the number ``k`` of their properties.  Events with malformed
    properties are set aside in the table beside the result's."""
    events = read_table(spark, data_dir, "events", ["event_id", "ts", "user_id", "event_type", "value", "props"],
                        spread_scan=True)
    kept, _ = write_typed_events(events, fresh_dir(spark, "tables", "events"))
    return kept


def write_typed_events(events: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``events`` once into a new folder.  Returns the well-formed ones
    with ``k``, and ``event_id`` and ``props`` of the malformed ones."""
    columns = [c for c in events.columns if c != "props"]
    typed = parsed_properties(events).select(
        *columns, integer_property("properties", "k").alias("k"),
        F.when(F.col("malformed"), F.col("props")).alias("props"), "malformed")
    typed.write.partitionBy("malformed").parquet(path)
    stored = events.sparkSession.read.schema(typed.schema).parquet(path)
    return (stored.where("not malformed").select(*columns, "k"),
            stored.where("malformed").select("event_id", "props"))
