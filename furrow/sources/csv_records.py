"""Split CSV files into records in parallel, using the same parsing rules regardless of file size.

LF, CRLF and CR terminate a record, except inside a quoted field. Only a leading quote opens a quoted field, so ``2"``
is plain text. Spark splits files at line boundaries. One-row summaries of the preceding splits determine whether a
split starts inside a quoted field, and continuation lines are reassigned to the split where their record began.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.functions.csv_text import QUOTED_TEXT
from furrow.session import checkpoint

SPLIT_COLUMNS = ["_file", "_offset"]

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\r]*+'
_ENDS_INSIDE_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN}[,\r])*+"{QUOTED_TEXT}\z'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r|\z)"


def with_file_split(scan_df: DataFrame) -> DataFrame:
    """Add ``SPLIT_COLUMNS``, the source file path and split offset, to each row of a file scan."""
    return scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_offset": F.col("_metadata.file_block_start"),
        }
    )


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and the data records, both as text in a ``record`` column. Empty lines are skipped.

    Records with the same ``SPLIT_COLUMNS`` are contiguous and in file order. An unterminated quoted field is an error.
    """
    lines_df = with_file_split(spark.read.text(path, lineSep="\n")).withColumn(
        "line", F.monotonically_increasing_id()
    )
    line_records_df = lines_df.withColumn(
        "record", F.rtrim("value", F.lit("\r"))
    ).filter(F.col("record") != "")
    first_row = line_records_df.select("record").first()
    is_header = F.col("record") == F.lit(first_row and first_row.record)

    file_checks_df = line_records_df.groupBy("_file").agg(
        (
            F.min_by(is_header, F.struct("_offset", "line"))
            & (F.count_if(is_header) == 1)
        ).alias("has_one_header"),
        F.bool_or(
            _ends_inside_quotes(F.col("record")) | F.col("record").contains("\r")
        ).alias("has_other_ends"),
    )
    # Fast path: skip the shuffle if every line is one record and headers can be identified by their text.
    if file_checks_df.filter(
        ~F.col("has_one_header") | F.col("has_other_ends")
    ).isEmpty():
        return line_records_df.select("record").limit(1), line_records_df.filter(
            ~is_header
        ).select(*SPLIT_COLUMNS, "record")
    records_df = checkpoint(_merge_multiline_records(checkpoint(lines_df)))
    return records_df.filter("is_header").select("record"), records_df.filter(
        ~F.col("is_header")
    ).select(*SPLIT_COLUMNS, "record")


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records and flag each file's header.

    ``opens`` is whether a line ends inside quotes if it starts outside them; ``stays`` is the same if it starts inside.
    """
    value = F.col("value")
    stays_quoted = ~value.contains('"') | _ends_inside_quotes(
        F.concat(F.lit('"'), value)
    )
    lines_df = lines_df.withColumns(
        {"opens": _ends_inside_quotes(value), "stays": stays_quoted}
    )

    assigned_df = lines_df.join(_summarize_splits(lines_df), SPLIT_COLUMNS)
    is_continuation = F.col("starts_inside") & F.coalesce(
        F.col("line") <= F.col("first_close"), F.lit(True)
    )
    assigned_df = assigned_df.withColumn(
        "home", F.when(is_continuation, F.col("last_home")).otherwise(F.col("_offset"))
    )
    split_window = Window.partitionBy("_file", "home")
    numbered_df = _with_quote_state(
        assigned_df, split_window.orderBy("_offset", "line")
    ).withColumn(
        "number",
        F.count_if(~F.col("starts_inside")).over(
            split_window.orderBy("_offset", "line")
        ),
    )

    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("_offset", "line", "value")))["value"],
        "\n",
    )
    cr_delimited_records = F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 1)
    records = F.when(F.col("text").contains("\r"), cr_delimited_records).otherwise(
        F.array("text")
    )
    is_first_record = F.row_number().over(split_window.orderBy("number", "piece")) == 1
    return (
        numbered_df.groupBy("_file", "home", "first_home", "number")
        .agg(F.rtrim(merged_text, F.lit("\r")).alias("text"))
        .select("*", F.posexplode(F.array_remove(records, "")).alias("piece", "record"))
        .withColumn(
            "is_header", is_first_record & (F.col("home") == F.col("first_home"))
        )
        .select("_file", F.col("home").alias("_offset"), "record", "is_header")
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Determine whether each split starts inside quotes, where that record would end, and which split it began in."""
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    line_id = F.col("line")
    splits_df = lines_df.groupBy(SPLIT_COLUMNS).agg(
        F.max(F.when(opens_quote == stays_quoted, line_id)).alias("settled_at"),
        F.max_by(opens_quote, F.when(opens_quote == stays_quoted, line_id)).alias(
            "settled"
        ),
        F.collect_list(F.when(opens_quote & ~stays_quoted, line_id)).alias("flips"),
        F.min(F.when(~stays_quoted, line_id)).alias("first_close"),
        F.bool_or(F.rtrim("value", F.lit("\r")) != "").alias("has_text"),
    )
    is_flipped = (
        F.size(
            F.filter(
                "flips",
                lambda flip_line: flip_line > F.coalesce("settled_at", F.lit(-1)),
            )
        )
        % 2
        == 1
    )
    split_transition = {
        "opens": F.coalesce("settled", F.lit(False)) != is_flipped,
        "stays": F.coalesce("settled", F.lit(True)) != is_flipped,
    }
    file_window = Window.partitionBy("_file")
    offset_window = file_window.orderBy("_offset")
    owner_offset = F.when(
        ~F.col("starts_inside") | F.col("first_close").isNotNull(), F.col("_offset")
    )
    summaries_df = checkpoint(
        _with_quote_state(
            splits_df.withColumns(split_transition).drop("flips"), offset_window
        ).select(
            *SPLIT_COLUMNS,
            "starts_inside",
            "first_close",
            F.max(owner_offset)
            .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("last_home"),
            F.min(F.when(F.col("has_text"), F.col("_offset")))
            .over(file_window)
            .alias("first_home"),
            F.max_by("ends_inside", "_offset").over(file_window).alias("never_closes"),
        )
    )
    if unterminated := summaries_df.filter("never_closes").first():
        raise ValueError(f"{unterminated['_file']} ends inside a quoted field.")
    return summaries_df


def _with_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside``. Each row preserves, toggles or overwrites the previous quote state."""
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    base_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != F.col("is_flipped")),
        ignorenulls=True,
    ).over(window)
    return (
        transitions_df.withColumn(
            "is_flipped", F.count_if(opens_quote & ~stays_quoted).over(window) % 2 == 1
        )
        .withColumn(
            "ends_inside", F.coalesce(base_state, F.lit(False)) != F.col("is_flipped")
        )
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(window))
    )
