"""CSV, JSON and Parquet result writers. Each reads its output back and returns the DataFrame."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter

from wattline.sources.files import Location

# Use standard CSV quoting and preserve whitespace in names.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of CSV files with headers. File name order preserves row order."""
    create_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)
    may_contain_newlines = any(dtype == "string" for _, dtype in df.dtypes)
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=may_contain_newlines
    )
    return reader.csv(path, schema=df.schema)


def save_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of JSON Lines files: one document per row, with explicit nulls."""
    create_overwrite_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer that replaces the output of an earlier run at ``path``, and nothing else.

    Spark empties the target before it reads anything. A mistyped path must not cost the job's
    input or somebody's other files, so a target that holds either is refused.
    """
    target = Location(df.sparkSession, path)
    if target.exists():
        target_prefix = (
            urlsplit(target.uri).netloc + urlsplit(target.uri).path
        ).rstrip("/") + "/"
        for input_uri in map(urlsplit, df.inputFiles()):
            if f"{input_uri.netloc}{unquote(input_uri.path)}/".startswith(
                target_prefix
            ):
                raise ValueError(
                    f"Writing to {path} would overwrite the job's own input."
                )
        is_spark_output = all(
            name.startswith(("part-", "part=")) for name in target.children()
        )
        if not (target.is_folder() and is_spark_output):
            raise FileExistsError(f"{path} is not the output of an earlier run.")
    return df.write.mode("overwrite")
