"""Read and write CSV in a portable dialect that round-trips values."""

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 with LF line endings. Null and '' are both written as an empty field; nothing else is read as null.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows per file instead.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV part files, each with a header, to a new directory, creating missing parents."""
    df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(output_dir)


def read_csv(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read CSV files whose header matches ``schema``, failing on any malformed row."""
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(paths)
