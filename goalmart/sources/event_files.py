"""Parsing for event files, each containing one JSON object. Supports batch and streaming inbox DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.functions import json_text
from goalmart.literacy import EVENT_RATE
from goalmart.operators.frames import with_costly_columns

EVENT_SUFFIX = ".json"

# Maps each output column to the JSON key that producers are expected to write.
TEXT_KEYS = {
    "event_id": "event_id",
    "event_timestamp": "timestamp",
    "event_type": "event_type",
    "id_municipio": "id_municipio",
}
DECLARED_KEYS = (*TEXT_KEYS.values(), EVENT_RATE)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Add a `members` column, which is null unless the body is exactly one standards-compliant JSON object."""
    json_df = files_df.withColumn("_document", json_text.parse_document(F.col("body")))
    return with_costly_columns(
        json_df, members=json_text.extract_single_object(F.col("_document"))
    ).drop("_document")


def extract_events(parsed_df: DataFrame) -> DataFrame:
    """Return one event per valid file. Missing or wrongly typed values become null; `_extra` holds unknown keys."""
    members = F.col("members")
    unknown = F.map_filter(
        members, lambda key, _: ~json_text.untag_string(key).isin(*DECLARED_KEYS)
    )
    extra_fields = F.transform_keys(unknown, lambda key, _: json_text.untag_string(key))
    return parsed_df.where(members.isNotNull()).select(
        "file_name",
        *(
            json_text.text_value(json_text.get_member(members, key)).alias(name)
            for name, key in TEXT_KEYS.items()
        ),
        json_text.number_value(json_text.get_member(members, EVENT_RATE)).alias(
            EVENT_RATE
        ),
        F.transform_values(
            extra_fields, lambda _, value: json_text.any_value(value)
        ).alias("_extra"),
    )


def extract_json_keys(parsed_df: DataFrame) -> DataFrame:
    """Return one row per top-level key in each valid file, with the JSON type of its value."""
    return parsed_df.select("file_name", "modified_at", F.explode("members")).select(
        "file_name",
        "modified_at",
        json_text.untag_string(F.col("key")).alias("json_key"),
        json_text.value_type(F.col("value")).alias("json_type"),
    )
