"""Ingestion of prebuilt profiles from a JSON Lines feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct, when

from patronkit.functions.json_values import (
    JSON_OBJECT_TYPE,
    json_identifier,
    parse_json_object,
    json_string,
    json_leading_integer,
)
from patronkit.functions.keys import account_key
from patronkit.storage.tables import TableGroup

PROFILE_SCHEMA = (
    "struct<user_id: string, name: string, email: string, phone: string, "
    "custom_attributes: struct<guest_id: string, purchase_times: bigint>>"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in `body`, adding a `profile` of `PROFILE_SCHEMA` and a `verdict`.

    `verdict` is 'malformed' for anything but a JSON object, 'no_user_id' for an object whose
    user_id is neither a non-empty string nor an integer, and 'valid' otherwise. A field of the
    wrong type becomes null without invalidating the line.
    """
    fields = col("_members")
    attributes = fields["custom_attributes"].try_cast(JSON_OBJECT_TYPE)
    user_id = json_identifier(fields, "body", "user_id")
    profile = struct(
        user_id,
        *(json_string(fields[name]) for name in ("name", "email", "phone")),
        struct(
            json_string(attributes["guest_id"]),
            json_leading_integer(attributes["purchase_times"]),
        ),
    ).cast(PROFILE_SCHEMA)
    error_reason = when(fields.isNull(), "malformed").when(
        user_id.isNull(), "no_user_id"
    )
    # Wrap in explode so the JSON is parsed once; otherwise each downstream filter would reparse it.
    parsed_json = explode(array(parse_json_object("body", lines.sparkSession)))
    parsed_df = lines.withColumn("_members", parsed_json)
    return parsed_df.select(
        "*", profile.alias("profile"), error_reason.otherwise("valid").alias("verdict")
    ).drop("_members")


def valid_profiles(parsed_df: DataFrame) -> DataFrame:
    """Flatten valid lines into profiles with a `profile_key` and all source columns but `body`."""
    profiles = parsed_df.where(col("verdict") == "valid").select(
        account_key("profile.user_id").alias("profile_key"), "profile.*", "*"
    )
    return profiles.drop("profile", "verdict", "body")


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and `verdict`."""
    return parsed_df.where(col("verdict") != "valid").drop("profile")


def read_profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse a folder of JSON Lines files, skipping blank lines."""
    return parse_lines(
        spark.read.text(folder).toDF("body").where(col("body").rlike(r"\S"))
    )


def load_profile_files(
    spark: SparkSession, folder: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load a folder of JSON Lines files into profile and quarantine tables, and return both."""
    parsed_df = read_profile_files(spark, folder)
    tables = TableGroup(spark, out_dir).publish(
        {"profiles": valid_profiles(parsed_df), "quarantine": invalid_lines(parsed_df)}
    )
    return tables["profiles"], tables["quarantine"]
