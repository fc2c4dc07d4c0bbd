"""Read exported post files, detecting their format from their content.

An export is a row of ``file_path``, ``dataset`` and ``body``. A dataset is JSON if any of its files
is an object or an array of objects, and CSV with a header line otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from moodtape.defaults import VOTE_FIELDS
from moodtape.functions.columns import once
from moodtape.functions.documents import csv_fields, parse_json_records
from moodtape.functions.numbers import parse_number
from moodtape.operators.joins import join_lookup
from moodtape.sources.landing import read_whole_files

FORMATS = ("json", "csv")
TEXT_FIELDS = ["id", "title", "subreddit", "timestamp"]


def read_export_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root``. Each subfolder is a dataset; top-level files use the root's name."""
    subfolder = nullif(regexp_extract("path", r"\A([^/]*)/", 1), lit(""))
    dataset = coalesce(subfolder, lit(root.rstrip("/").rsplit("/", 1)[-1]))
    files_df = read_whole_files(spark, root, [root])
    return files_df.select(
        col("path").alias("file_path"), dataset.alias("dataset"), "body"
    )


def parse_all_formats(exports_df: DataFrame) -> DataFrame:
    """Parse each file in every candidate ``format`` for its dataset.

    Each successful parse also emits a placeholder row with ``is_record`` false, so header-only files
    and empty arrays are not dropped. ``named_fields`` lists the field names present in a row.
    """
    empty_array = array().cast("array<string>")

    def build_row(
        file_format: str, names: Column, values: Column, is_record=True, corrupt=False
    ) -> Column:
        return struct(
            lit(file_format).alias("format"),
            lit(is_record).alias("is_record"),
            lit(corrupt).alias("corrupt"),
            names.alias("named_fields"),
            values.alias("values"),
        )

    json_rows = array_append(
        transform(
            "objects", lambda obj: build_row("json", map_keys(obj), map_values(obj))
        ),
        build_row("json", empty_array, empty_array, is_record=False),
    )
    header = col("header")
    data_lines = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    fallback_rows = concat(
        array(build_row("json", empty_array, empty_array, corrupt=True)),
        array(build_row("csv", header, empty_array, is_record=False)),
        transform(data_lines, lambda line: build_row("csv", header, csv_fields(line))),
    )

    def get_field(name: str) -> Column:
        return get("values", (array_position("named_fields", name) - 1).cast("int"))

    is_json = col("objects").isNotNull()
    json_objects = parse_json_records("body", MapType(StringType(), StringType()))
    return (
        exports_df.withColumn("objects", once(json_objects))
        .withColumn("lines", when(~is_json, split("body", r"\r?\n")))
        .withColumn("header", csv_fields(get("lines", 0)))
        .select(
            "dataset",
            "file_path",
            inline(when(is_json, json_rows).otherwise(fallback_rows)),
        )
        .withColumns({name: get_field(name) for name in TEXT_FIELDS})
        .withColumns({name: parse_number(get_field(name)) for name in VOTE_FIELDS})
        .drop("values")
    )


def parse_export_records(
    exports_df: DataFrame, file_format: str | None = None
) -> DataFrame:
    """Return one row per record. In a JSON dataset, a non-JSON file yields one corrupt record."""
    records_df = parse_all_formats(exports_df).where("is_record")
    if file_format is None:
        is_json = parse_json_records(
            "body", StructType().add("id", StringType())
        ).isNotNull()
        detected_format = (
            when(bool_or(is_json), "json").otherwise("csv").alias("format")
        )
        formats_df = exports_df.groupBy("dataset").agg(detected_format)
        records_df = join_lookup(records_df, formats_df, ["dataset", "format"])
    elif file_format in FORMATS:
        records_df = records_df.where(col("format") == file_format)
    else:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    return records_df.select(
        "dataset", "file_path", "format", "corrupt", *TEXT_FIELDS, *VOTE_FIELDS
    )
