"""Reader for the branches' CSV exports: one record per line, comma-delimited, quotes escaped by doubling.

Files are read as text and parsed line by line. Spark's CSV source would lose the row order, which cleaning
depends on, and can neither report why a line is unreadable nor handle a different column order per file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.operators.joins import lookup
from tillscope.operators.layout import evaluate_once, fixed_partition_count
from tillscope.sources.schemas import EXPORT_FIELDS
from tillscope.sources.scratch import materialize, new_scratch_path

# CSV header name of each export field.
HEADER_NAMES = "InvoiceNo StockCode Description Quantity InvoiceDate UnitPrice CustomerID Country".split()
READABLE, BLANK = "ok", "blank"

# Header detection scans only the splits that start within this many bytes, to avoid reading the whole file.
_HEADER_SCAN_BYTES = 1 << 20
_DIALECT = {"quote": '"', "escape": '"'}
# Matches a field and its leading comma. Only a quote at the start of the field opens a quoted section.
_FIELD_PATTERN = r',(?:"[^"]*+(?:""[^"]*+)*+")?[^,]*+'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def read_export(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files in ``input_dir``; return rows in the ``invoice_lines`` schema and the unreadable lines."""
    return split_readable_lines(read_lines(spark, input_dir))


def split_readable_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``read_lines`` into readable and unreadable lines."""
    is_readable = F.col("status") == READABLE
    return (
        lines_df.filter(is_readable).select("line_no", *EXPORT_FIELDS),
        lines_df.filter(~is_readable).select(
            "file_name", "line_in_file", "line_no", "status", "line_text"
        ),
    )


def read_lines(
    spark: SparkSession, input_dir: str, require_header: bool = False
) -> DataFrame:
    """Parse all lines of the files in ``input_dir``, adding ``file_name``, ``line_in_file`` and ``line_no``.

    Fields are resolved by name from each file's first non-empty line, and ``missing_columns`` lists any not found. A
    file with missing columns is rejected, unless no header is required and every name found is in its default position.

    ``line_no`` is a global line number across files in path order. Large files are still read in parallel: each
    split numbers its own lines, which are then offset by the row count of the preceding splits. The numbering is
    materialized because Spark may split the files differently on a reread. ``line_text`` is kept for unreadable lines.
    """
    split_key = ["path", "split_start"]
    raw_df = _read_raw_lines(spark, input_dir)
    layouts_df = materialize(
        _detect_layouts(
            _read_raw_lines(spark, input_dir, _HEADER_SCAN_BYTES), require_header
        )
    )
    max_columns = layouts_df.agg(F.max("n_columns")).first()[0] or 1
    with_layout_df = lookup(raw_df, layouts_df, "path", "left", spread_by="position")
    is_header = F.col("line_text") == F.col("header")
    is_rejected = F.isnull("places")
    parsed_df = _parse(
        with_layout_df,
        is_header,
        is_rejected,
        F.col("n_columns"),
        F.col("places"),
        max_columns,
    )
    pruned_df = parsed_df.withColumn(
        "line_text", F.when(F.col("status") != READABLE, F.col("line_text"))
    )
    df = materialize(
        pruned_df.drop("header", "places", "n_columns").fillna(
            ", ".join(HEADER_NAMES), "missing_columns"
        )
    )

    # These windows process only one row per split, i.e. per 128 MB of input.
    splits_df = df.groupBy(*split_key).agg(
        F.count("*").alias("n"), F.max("position").alias("last_position")
    )
    windows = {
        "line_no": Window.orderBy(*split_key),
        "line_in_file": Window.partitionBy("path").orderBy(*split_key),
    }
    offsets = (
        (F.sum("n").over(window) - F.col("last_position")).alias(name)
        for name, window in windows.items()
    )
    joined_df = lookup(
        df,
        materialize(splits_df.select(*split_key, *offsets)),
        split_key,
        spread_by="position",
    )
    return joined_df.withColumns(
        {col: F.col(col) + F.col("position") for col in windows}
    ).drop(*split_key, "position")


def restore_and_read(archive: DataFrame, require_header: bool = False) -> DataFrame:
    """Restore archived ``csv_lines`` to files in shared scratch storage and parse them with ``read_lines``."""
    spark = archive.sparkSession
    scratch_dir = new_scratch_path(archive.sparkSession, "csv")
    df = archive.repartition(
        fixed_partition_count(spark), "file_name"
    ).sortWithinPartitions("file_name", "line_no")
    write = df.select("file_name", "line_text").write.partitionBy("file_name").text
    _, in_order = run_concurrently(
        spark, [partial(write, str(scratch_dir)), partial(_files_are_in_order, archive)]
    )
    try:
        lines_df = read_lines(spark, str(scratch_dir), require_header)
    finally:
        scratch_dir.discard()
    if in_order:
        return lines_df
    row_num = (
        F.row_number()
        .over(Window.partitionBy("file_name").orderBy("line_no"))
        .alias("line_in_file")
    )
    return lines_df.drop("line_no").join(
        archive.select("file_name", row_num, "line_no"), ["file_name", "line_in_file"]
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and the eight typed fields, which are unquoted, untrimmed, and null for unreadable lines.

    Intended for lines with no source file, so the default column order is assumed.
    """
    is_header = F.col("line_text").startswith(f"{HEADER_NAMES[0]},")
    n_columns = len(HEADER_NAMES)
    return _parse(
        lines_df,
        is_header,
        F.lit(False),
        F.lit(n_columns),
        _default_field_positions(),
        n_columns,
    )


def _read_raw_lines(
    spark: SparkSession, input_dir: str, scan_bytes: int | None = None
) -> DataFrame:
    """Read lines from all splits, or only from the splits that start within ``scan_bytes``.

    A partition directory ``file_name=x`` is treated as a file named x.
    """
    df = spark.read.text(input_dir)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    if "file_name" in df.columns:
        df = spark.read.schema("value string, file_name string").text(input_dir)
        name = F.nvl("file_name", F.lit(""))
    return (
        df.filter(F.col("_metadata.file_block_start") < scan_bytes)
        if scan_bytes
        else df
    ).select(
        F.col("value").alias("line_text"),
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
    )


def _detect_layouts(raw_df: DataFrame, require_header: bool) -> DataFrame:
    """Detect each file's ``header`` (if any), ``n_columns`` and field positions (``places``, null if rejected)."""
    first_line = F.min_by("line_text", F.struct("split_start", "position")).alias(
        "header"
    )
    headers_df = raw_df.filter("line_text != ''").groupBy("path").agg(first_line)
    fields = F.regexp_extract_all(
        F.regexp_replace("header", r"\A\uFEFF?", ","), F.lit(_FIELD_PATTERN), 0
    )
    names = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A,(?:"(.*)"\z)?', "$1")
    )
    positions = F.array(
        *(F.array_position("names", name).cast("int") for name in HEADER_NAMES)
    )
    missing_columns = F.filter(
        F.lit(list(HEADER_NAMES)), lambda _, i: F.col("found")[i] == 0
    )
    has_all_columns = F.array_min("found") > 0
    use_defaults = F.array_min(
        F.transform("found", lambda pos, i: pos.isin(0, i + 1))
    ) & F.lit(not require_header)
    return (
        evaluate_once(headers_df, names=names)
        .withColumn("found", positions)
        .select(
            "path",
            F.when(has_all_columns, F.col("header")).alias("header"),
            F.when(has_all_columns, F.size("names"))
            .otherwise(len(HEADER_NAMES))
            .alias("n_columns"),
            F.when(has_all_columns, F.col("found"))
            .when(use_defaults, _default_field_positions())
            .alias("places"),
            F.array_join(missing_columns, ", ").alias("missing_columns"),
        )
    )


def _default_field_positions() -> Column:
    return F.sequence(F.lit(1), F.lit(len(HEADER_NAMES)))


def _files_are_in_order(archive: DataFrame) -> bool:
    """Check whether reading the restored files in path order preserves ``line_no`` order."""
    ranges_df = archive.groupBy("file_name").agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    misordered = F.lag("last").over(
        Window.orderBy(F.concat("file_name", F.lit("/")))
    ) > F.col("first")
    # Special characters are escaped in partition paths, which may change the sort order.
    return (
        ranges_df.withColumn(
            "astray", misordered | F.col("file_name").rlike(r"[^\w.-]")
        )
        .filter("astray")
        .isEmpty()
    )


def _parse(
    df: DataFrame,
    is_header: Column,
    is_rejected: Column,
    n_columns: Column,
    positions: Column,
    max_columns: int,
) -> DataFrame:
    """Parse ``line_text`` into ``status`` and the typed export fields.

    ``positions`` holds each field's 1-based index among a line's ``n_columns``, which is at most ``max_columns``.
    """
    text = F.col("line_text")
    n_fields = F.regexp_count(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN))
    skip_reason = (
        F.when(text == "", BLANK)
        .when(is_header, "header")
        .when(is_rejected, "missing_columns")
        .when(_count_occurrences(text, '"') % 2 == 1, "bad_quotes")
        .when(
            (_count_occurrences(text, ",") >= n_columns) & (n_fields > n_columns),
            "extra_fields",
        )
    )
    # Read numbers as strings first, since the CSV reader accepts forms such as 1e3 and NaN.
    schema = ", ".join(f"column_{i} string" for i in range(max_columns))
    columns = F.when(F.col("status").isNull(), F.from_csv(text, schema, _DIALECT))
    values = F.expr("array(columns.*)")
    fields = F.struct(
        *(
            F.try_element_at(values, positions[i]).alias(name)
            for i, name in enumerate(EXPORT_FIELDS)
        )
    )
    parsed_df = evaluate_once(
        evaluate_once(df, status=skip_reason), columns=columns
    ).withColumn("fields", fields)

    quantity = F.col("fields.quantity")
    price = F.col("fields.unit_price")
    bad_quantity = quantity.isNotNull() & (
        ~quantity.rlike(_INTEGER_PATTERN) | quantity.try_cast("int").isNull()
    )
    numeric_status = F.when(
        bad_quantity | ~price.rlike(_DECIMAL_PATTERN), "bad_number"
    ).otherwise(READABLE)
    is_readable = F.col("status") == READABLE
    typed_cols = (
        F.when(is_readable, F.col("fields")[c].try_cast(t)).alias(c)
        for c, t in EXPORT_FIELDS.items()
    )
    return evaluate_once(parsed_df, status=F.coalesce("status", numeric_status)).select(
        *df.columns, "status", *typed_cols
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
