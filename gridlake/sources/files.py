"""File sinks and sources: Parquet zones, landing CSV and JSON-lines documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridlake.functions.lists import format_list, parse_list_column
from gridlake.schemas import CUSTOMER_ATTRIBUTES_SCHEMA

# CSV dialect of the landing zone: a header line, RFC 4180 quoting (a quote
# inside a value is doubled), NULL as an empty unquoted field and empty text
# as "".  Spark turns every value equal to ``nullValue`` into NULL, quoted or
# not, so reading sets ``nullValue`` to a character that never occurs: an
# unquoted empty field still reads as NULL and "" reads as empty text.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": ""}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000", "multiLine": "true"}

LANDING_ROWS_PER_FILE = 1_000_000

# Landed values are written exactly: no trimming of outer blanks (Spark's CSV
# writer trims by default), and timestamps keep their microseconds.
LANDING_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_parquet_overwrite(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replaces a table folder.  ``files`` fixes the number of output files;
    without it adaptive execution sizes the final stage."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def write_parquet_append(df: DataFrame, path: str) -> None:
    """Adds files to a table folder, keeping what is there."""
    df.write.mode("append").parquet(path)


def write_parquet_by_day(df: DataFrame, path: str, cols=("year", "month", "day")) -> None:
    """Writes into ``year=/month=/day=`` folders, replacing the previous tree.

    The rebalance hint groups each day's rows into few files while adaptive
    execution splits a day that is too large for one task."""
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def write_landing_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Lands rows as CSV with a header; values are written exactly as they are.

    Values may hold line breaks, so one task reads a whole file; files are
    therefore closed at ``LANDING_ROWS_PER_FILE`` rows and the next one begun."""
    df.write.mode(mode).option("maxRecordsPerFile", LANDING_ROWS_PER_FILE).options(**CSV_WRITE_OPTIONS).options(**LANDING_WRITE_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Reads landing CSV.  With a schema, values keep their declared types;
    without one the types are inferred (slower, and lossy for text of digits)."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower()) \
        .option("timestampFormat", LANDING_WRITE_OPTIONS["timestampFormat"])
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads Parquet through a path or wildcard."""
    return spark.read.parquet(path)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads JSON lines with a given schema, one document per line."""
    return spark.read.schema(schema).json(path)


# The attribute table's list columns and the element type of each.
ATTRIBUTE_LIST_COLUMNS = {"contracts": "bigint", "contracts_act": "bigint", "switch_dates": "date"}


def _with_header(header: str):
    def prepend(batches):
        import pandas as pd

        yield pd.DataFrame({"value": [header]})
        yield from batches

    return prepend


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """CSV with a header where every value is quoted (quotes doubled) and
    NULL is an empty, unquoted field, so NULL and empty text stay apart.

    Spark's ``quoteAll`` quotes NULLs as well, so each line is formatted as a
    JVM expression and written as text; a pass over each partition's Arrow
    batches puts the header line first in every output file."""
    def quoted(c):
        return F.concat(F.lit('"'), F.replace(F.col(f"`{c}`").cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))

    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    lines = df.select(F.concat_ws(",", *[F.coalesce(quoted(c), F.lit("")) for c in df.columns]).alias("value"))
    lines.mapInPandas(_with_header(header), "value string").write.mode("overwrite").text(path)


def write_attribute_csv(attributes: DataFrame, path: str) -> None:
    """Exports the attribute table as CSV with a header, every value quoted,
    NULL as an empty field and lists as ``[1, 2]`` text in sorted order."""
    cols = [format_list(F.array_sort(c)).alias(c) if c in ATTRIBUTE_LIST_COLUMNS else F.col(c)
            for c in attributes.columns]
    write_quoted_csv(attributes.select(*cols), path)


def read_attribute_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an attribute CSV export with the attribute schema given and turns
    list text back into typed arrays (``[]`` empty, an empty field NULL)."""
    schema = StructType.fromDDL(CUSTOMER_ATTRIBUTES_SCHEMA)
    text_schema = StructType([StructField(f.name, StringType()) if f.name in ATTRIBUTE_LIST_COLUMNS else f
                              for f in schema.fields])
    raw = scan_csv(spark, path, text_schema)
    return raw.select(*[parse_list_column(c, ATTRIBUTE_LIST_COLUMNS[c]).alias(c) if c in ATTRIBUTE_LIST_COLUMNS
                        else F.col(c) for c in raw.columns])


# Prefix of the per-day search index names.
DAILY_INDEX_PREFIX = "customer-activities-index-day-"

ACTIVITY_DOCUMENT_SCHEMA = (
    "activity_type string, activity_subtype string, activity_id bigint, activity_date date, "
    "year int, month int, day int"
)


def activity_documents(activities: DataFrame, prefix: str = DAILY_INDEX_PREFIX) -> DataFrame:
    """(index_name, value): one JSON document per dated activity, routed to
    the index of its own day, grouped and sorted by index.  Rows are sorted as
    columns, which take less memory than their documents."""
    from gridlake.functions.dates import daily_index_name
    from gridlake.functions.lists import activity_json

    # never null, which the writer would otherwise guard against by sorting again
    index = F.coalesce(daily_index_name(F.col("activity_date"), prefix), F.lit(""))
    dated = activities.where(F.col("activity_date").isNotNull()).withColumn("index_name", index)
    grouped = dated.hint("rebalance", "index_name").sortWithinPartitions("index_name")
    return grouped.select("index_name", activity_json(activities.columns).alias("value"))


def write_daily_index(activities: DataFrame, path: str, prefix: str = DAILY_INDEX_PREFIX) -> None:
    """Writes one JSON-lines folder per index (``index_name=<name>``), ready
    for bulk loading.  Rows are grouped by index before writing, so a task
    writes few folders; adaptive execution splits a day that is too big."""
    activity_documents(activities, prefix).write.mode("overwrite").partitionBy("index_name").text(path)


def read_daily_index(spark: SparkSession, path: str) -> DataFrame:
    """Reads index folders back: index_name and the parsed document fields."""
    documents = scan_json_lines(spark, path, ACTIVITY_DOCUMENT_SCHEMA + ", index_name string")
    return documents.select("index_name", *[c for c in documents.columns if c != "index_name"])
