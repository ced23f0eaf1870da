"""Uploaded CSV files, kept as a table of lines, read as CSV at scale.

Uploads arrive as two tables: `uploads` (one row per file: upload_id, kind,
uploaded_at, ...) and `upload_lines` (upload_id, line_no, line), one row per
physical line without its final line feed. Reading them here, instead of one
`spark.read.csv` per file, lets every file keep its own header and judge its
own lines while Spark processes all files at once.

Per line, everything is a Spark expression: quote-aware splitting takes one
field after the other with a regular expression that steps over quoted
stretches, so time grows with the length of a line alone. Records that continue
over several lines (an odd number of quotes so far) are stitched together by
running quote counts computed per block of lines and offset per file, so a
file holding a third of all lines is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import ascii_lower, strip_one_cr

# The header line a file of each kind must start with, as column names.
CONTACT_HEADER = ["id", "full_name", "city", "age", "email", "phone", "country", "signup_date", "notes"]
VISIT_HEADER = ["visit_id", "id", "place", "spend", "currency", "visited_at", "channel"]
HEADERS = {"contacts": CONTACT_HEADER, "visits": VISIT_HEADER}

# Lines per block when stitching multi-line records.
BLOCK_LINES = 1 << 16

# A comma and the field after it: plain text and quoted stretches in turn, the last of which may be left open.
_COMMA_AND_FIELD = r',([^",]*+(?:"[^"]*+"?+[^",]*+)*+)'

# Typed-field rules of a visit line.
VISIT_ID_TEXT = r"\A[0-9]{1,18}\z"
AMOUNT_TEXT = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_outside_quotes(text: Column) -> Column:
    """Split at every comma that has an even number of double quotes before it."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_COMMA_AND_FIELD), F.lit(1))


def unquote(field: Column, doubled_quotes: bool = True) -> Column:
    """Drop the quotes around a quoted field; optionally decode doubled quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    if doubled_quotes:
        inner = F.replace(inner, F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, inner).otherwise(field)


def _empty_as_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def header_check(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per upload: upload_id, kind, header_ok.

    A header is ok when line 1, minus one trailing carriage return and split
    at every comma, equals the names its kind requires, ignoring ASCII case.
    A byte-order mark, a space after a comma, another separator, a data line
    in place of the header or a file without lines all fail.
    """
    first = lines.where(F.col("line_no") == 1).select(
        "upload_id", F.transform(F.split(strip_one_cr(F.col("line")), ",", -1), ascii_lower).alias("names")
    )
    expected = F.lit(None).cast("array<string>")
    for kind, names in HEADERS.items():
        expected = F.when(F.col("kind") == kind, F.array(*[F.lit(n) for n in names])).otherwise(expected)
    return (
        uploads.select("upload_id", "kind")
        .join(first, "upload_id", "left")
        .select("upload_id", "kind", F.coalesce(F.col("names") == expected, F.lit(False)).alias("header_ok"))
    )


def _readable_lines(uploads: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Lines after the header of files of `kind` whose header is ok."""
    ok = header_check(uploads.where(F.col("kind") == kind), lines).where("header_ok").select("upload_id")
    return lines.where(F.col("line_no") > 1).join(ok, "upload_id", "left_semi")


def skipped_files(uploads: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Uploads of `kind` that are not read because their header failed."""
    checked = header_check(uploads.where(F.col("kind") == kind), lines)
    return checked.where(~F.col("header_ok")).select("upload_id", "kind")


def parse_visit_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Type every data line of the visit files whose header is ok.

    Returns upload_id, line_no, status ('ok' or 'bad'), the seven typed fields
    (NULL on bad lines) and the raw line. A line is first stripped of one
    trailing carriage return and skipped when then empty; it is split at
    commas outside double quotes and the quotes around a quoted field are
    dropped. It is good with exactly seven fields, a visit_id of 1 to 18
    digits, a spend of an optional minus, digits and optionally a dot with one
    or two digits (fitting DECIMAL(18,2)), and a valid 'YYYY-MM-DD HH:MM:SS'
    visit time. Empty text is NULL. Nothing is trimmed; case matters.
    """
    data = (
        _readable_lines(uploads, lines, "visits")
        .select("upload_id", "line_no", strip_one_cr(F.col("line")).alias("raw"))
        .where(F.col("raw") != "")
    )
    fields = F.transform(split_outside_quotes(F.col("raw")), lambda f: unquote(f, doubled_quotes=False))
    parsed = data.select("upload_id", "line_no", "raw", fields.alias("f"))

    def field(i: int) -> Column:
        return _empty_as_null(F.get(F.col("f"), i))

    spend = field(3).try_cast("decimal(18,2)")
    visited_at = field(5).try_cast("timestamp_ntz")
    good = (
        (F.size("f") == 7)
        & F.coalesce(field(0).rlike(VISIT_ID_TEXT), F.lit(False))
        & F.coalesce(field(3).rlike(AMOUNT_TEXT), F.lit(False))
        & spend.isNotNull()
        & F.coalesce(field(5).rlike(TIMESTAMP_TEXT), F.lit(False))
        & visited_at.isNotNull()
    )
    typed = {
        "visit_id": field(0).cast("long"),
        "id": field(1),
        "place": field(2),
        "spend": spend,
        "currency": field(4),
        "visited_at": visited_at,
        "channel": field(6),
    }
    return parsed.select(
        "upload_id",
        "line_no",
        F.when(good, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        *[F.when(good, c).alias(n) for n, c in typed.items()],
        "raw",
    )


def _record_numbers(data: DataFrame) -> DataFrame:
    """Number the records of each file: add `__record` to every line, and
    `__open`, whether the line begins inside quotes.

    A record starts at a line with an even number of double quotes in all
    earlier lines of the file. Lines are numbered in blocks of BLOCK_LINES:
    inside a block, one ordered pass gives each line the parity of quotes
    before it in the block and the running counts of lines with even and odd
    parity. Per block, the total parity and the count of even-parity lines
    then give, by a small pass over blocks, the file's quote parity and the
    number of records before each block, which fix which parity starts a
    record there. No task holds more than one block of a file.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    in_block = Window.partitionBy("upload_id", "__block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("upload_id", "__block")
    lines = (
        data.withColumn("__block", block)
        .withColumn("__local", F.coalesce(F.sum("__odd").over(before), F.lit(0)) % 2)
        .withColumn("__even", (F.col("__local") == 0).cast("long"))
        .withColumn("__seen", F.count(F.lit(1)).over(upto))
        .withColumn("__even_seen", F.sum("__even").over(upto))
        .withColumn("__block_parity", F.sum("__odd").over(whole) % 2)
        .withColumn("__block_even", F.sum("__even").over(whole))
        .withColumn("__block_lines", F.count(F.lit(1)).over(whole))
    )
    earlier = Window.partitionBy("upload_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.select("upload_id", "__block", "__block_parity", "__block_even", "__block_lines")
        .distinct()
        .withColumn("__parity_before", F.coalesce(F.sum("__block_parity").over(earlier), F.lit(0)) % 2)
        .withColumn(
            "__block_starts",
            F.when(F.col("__parity_before") == 0, F.col("__block_even")).otherwise(
                F.col("__block_lines") - F.col("__block_even")
            ),
        )
        .withColumn("__records_before", F.coalesce(F.sum("__block_starts").over(earlier), F.lit(0)))
        .select("upload_id", "__block", "__parity_before", "__records_before")
    )
    starts_so_far = F.when(F.col("__parity_before") == 0, F.col("__even_seen")).otherwise(
        F.col("__seen") - F.col("__even_seen")
    )
    return lines.join(blocks, ["upload_id", "__block"]).select(
        *data.columns,
        (F.col("__records_before") + starts_so_far).alias("__record"),
        (F.col("__local") != F.col("__parity_before")).alias("__open"),
    )


def contact_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Stitch the data lines of contact files with an ok header into records.

    A record starts at a line and, while it holds an odd number of double
    quotes, continues with the next line after a line feed; each line first
    loses one trailing carriage return. Returns upload_id, line_no (of the
    record's first line), text_line_no, n_fields and text; empty records are
    skipped. Fields are counted line by line, and only records with as many as
    the header are put together. Others have one row for each of their lines,
    numbered by text_line_no, so that a stray quote that swallows the lines
    after it makes no value larger than a line.
    """
    data = _readable_lines(uploads, lines, "contacts").select(
        "upload_id", "line_no", strip_one_cr(F.col("line")).alias("text")
    )
    quotes = F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    data = _record_numbers(data.withColumn("__odd", (quotes % 2).cast("long")))
    begun = F.when(F.col("__open"), F.concat(F.lit('"'), F.col("text"))).otherwise(F.col("text"))
    data = data.withColumn("__commas", F.size(split_outside_quotes(begun)) - 1)
    sizes = data.groupBy("upload_id", "__record").agg(
        F.min("line_no").alias("__first"), (F.sum("__commas") + 1).alias("n_fields"), F.count("*").alias("__lines")
    )
    parts = data.join(sizes, ["upload_id", "__record"]).where((F.col("text") != "") | (F.col("__lines") > 1))
    whole = F.col("n_fields") == len(CONTACT_HEADER)
    text_line = F.when(whole, F.col("__first")).otherwise(F.col("line_no")).alias("text_line_no")
    return parts.groupBy("upload_id", F.col("__first").alias("first_line_no"), text_line, "n_fields").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda p: p["text"]), "\n"
        ).alias("text")
    ).withColumnRenamed("first_line_no", "line_no")


def parse_contact_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Split contact records into the nine header fields, as text.

    Returns upload_id, line_no, status, the nine fields, text_line_no and the
    raw text. A good record is one row; a bad one has a row for each of its
    lines, with the record's line_no, the line's text_line_no and its text.
    A record is split at commas outside quotes; a quoted field loses its
    outer quotes and each doubled quote inside becomes one. It is 'ok' with
    exactly nine fields. Empty text is NULL, nothing is trimmed, and a bad
    record has NULL fields.
    """
    records = contact_records(uploads, lines)
    fields = F.transform(split_outside_quotes(F.col("text")), lambda f: unquote(f, doubled_quotes=True))
    parsed = records.select(
        "upload_id", "line_no", "text_line_no", "n_fields", F.col("text").alias("raw"), fields.alias("f")
    )
    good = F.col("n_fields") == len(CONTACT_HEADER)
    return parsed.select(
        "upload_id",
        "line_no",
        F.when(good, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        *[F.when(good, _empty_as_null(F.get(F.col("f"), i))).alias(n) for i, n in enumerate(CONTACT_HEADER)],
        "text_line_no",
        "raw",
    )


def parse_with_default_reader(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Every upload read as CSV with a header, by Spark's default CSV rules.

    Each file keeps its own header. Records are single lines; quotes are '"'
    with backslash escapes, nothing is trimmed, empty fields are NULL, short
    rows are NULL-padded and long rows are cut to the header's width, exactly
    as `spark.read.csv(path, header=True)` reads one file. Since the files'
    columns differ, the result is long: upload_id, line_no, column_no (from
    1), column (the header name) and value. The parse is as wide as the widest
    header line, found first by a small aggregate over the first lines.
    """
    text = strip_one_cr(F.col("line"))
    header_width = F.size(split_outside_quotes(text))
    widest = lines.where(F.col("line_no") == 1).agg(F.max(header_width)).first()[0] or 1
    wide = ", ".join(f"_c{i} STRING" for i in range(widest))
    parsed = lines.select(
        "upload_id",
        "line_no",
        F.from_csv(text, wide).alias("r"),
        (text == "").alias("blank"),
        header_width.alias("width"),
    ).select(
        "upload_id",
        "line_no",
        F.array(*[F.col(f"r._c{i}") for i in range(widest)]).alias("v"),
        "blank",
        "width",
    )
    header = parsed.where(F.col("line_no") == 1).select(
        "upload_id", F.col("v").alias("names"), F.col("width")
    )
    header = header.join(uploads.select("upload_id"), "upload_id", "left_semi")
    body = parsed.where((F.col("line_no") > 1) & ~F.col("blank")).select("upload_id", "line_no", "v")
    return (
        body.join(header, "upload_id")
        .select("upload_id", "line_no", "names", F.posexplode(F.slice("v", 1, F.col("width"))).alias("pos", "value"))
        .select(
            "upload_id",
            "line_no",
            (F.col("pos") + 1).alias("column_no"),
            F.coalesce(
                F.get(F.col("names"), F.col("pos")), F.concat(F.lit("_c"), F.col("pos").cast("string"))
            ).alias("column"),
            "value",
        )
    )
