"""CSV scan and sink.

`read_csv` reads comma-separated text with a header into all-text columns,
exactly as Spark's reader does by default: an empty field is NULL, short rows
are NULL-padded, long rows are cut, and records do not span lines. Pass
`**options` for anything else, or use `FREE_TEXT_READ` / `FREE_TEXT_WRITE`,
which let quoted values span lines and keep surrounding white space.

`write_csv` replaces a folder with CSV part files, in parallel by default.
`single_file=True` gives one part file, at the price of one writing task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.plans.tables import saved

# Writer options under which text survives a round trip: quotes are escaped
# by doubling them, and leading and trailing white space is kept.
FREE_TEXT_WRITE = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The matching reader options: quoted values may span lines, doubled quotes
# are decoded.
FREE_TEXT_READ = {
    "multiLine": "true",
    "escape": '"',
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a header into string columns, or under `schema` if given."""
    reader = spark.read.option("header", header).option("sep", ",")
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    single_file: bool = False,
    **options: str,
) -> None:
    """Replace the folder at `path` with CSV part files of `df`.

    With `single_file=True` the folder holds exactly one part file. The rows
    are first saved as Parquet under the session's checkpoint folder, so everything
    upstream still runs in parallel, and the single task that writes the file
    reads compressed columns, which are far smaller than shuffled rows.
    """
    if single_file:
        df = saved(df, "single-file-rows", compression="zstd").coalesce(1)
    writer = df.write.mode("overwrite").option("header", header)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


# Options that also keep empty text and NULL apart: NULL is written as the
# NUL character and read back as NULL, while empty text stays empty. A value
# holding only a NUL character would read back as NULL.
LOSSLESS_WRITE = {**FREE_TEXT_WRITE, "nullValue": "\u0000"}
LOSSLESS_READ = {**FREE_TEXT_READ, "nullValue": "\u0000"}
