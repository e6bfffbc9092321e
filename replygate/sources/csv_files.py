"""Strict, splittable reader for question CSV files with the four-column RECORD schema.

Spark's CSV reader is unsuitable here. It cannot split a file that has quoted line breaks, and one file may be most of
the load. It also tolerates misplaced quotes, for which a file must be rejected, and drops NUL characters.

Files are instead read as lines and processed in steps that are each distributed, regardless of file size:

1. ``with_quote_counts`` computes running counts within each file split as it is read. The number of preceding quotes
   determines whether a line continues a quoted field.
2. ``assign_record_numbers`` propagates those counts across splits and assigns each line a record number.
3. ``validate_files`` finds each file's first malformed record.
4. ``parse_records`` parses the lines of the valid files into typed rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from replygate.session import lent_settings
from replygate.sources.files import Location, as_reader_path
from replygate.sources.workspace import materialize

RECORD = (
    StructType()
    .add("class_index", "integer")
    .add("question_title", "string")
    .add("question_content", "string")
    .add("best_answer", "string")
)

_SPLIT = ["file", "split"]

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive to avoid backtracking on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def _strip_final_line_feed(text: str) -> Column:
    """Strip a file's trailing LF. If it has none, append CR so that the last record is treated as ending in CRLF."""
    return when(col(text).endswith("\n"), left(text, length(text) - 1)).otherwise(
        concat(text, lit("\r"))
    )


def write_csv_files(deliveries: DataFrame, folder: Location) -> None:
    """Write each (file_no, csv_text) row as a file under a new folder, with ``file_no=N`` in its path."""
    files = deliveries.select(
        "file_no", _strip_final_line_feed("csv_text").alias("text")
    )
    # Move files into place at task commit. Moving them sequentially at job commit takes longer than writing them.
    committer_options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    files.write.options(**committer_options).partitionBy("file_no").text(
        folder.path, lineSep="\n"
    )


def extract_file_number(path: str = "file") -> Column:
    """Extract N from a path containing ``/file_no=N``, or return null if there is no match."""
    return regexp_extract(path, "/file_no=(-?[0-9]+)", 1).try_cast("bigint")


def lines_of_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read files as one row per line, with columns file, split, line_no (the order within the split) and text."""
    # Limit listing parallelism. Otherwise Spark starts one task per file just to get its size.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with lent_settings(spark, listing_settings):
        lines = spark.read.text(
            list(map(as_reader_path, uris)), lineSep="\n", recursiveFileLookup=True
        )
    return lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("text"),
    )


def read_table_lines(deliveries: DataFrame) -> DataFrame:
    """Explode (file_no, csv_text) rows into the columns of ``lines_of_files``, with the file number as ``file``."""
    lines = posexplode(split(_strip_final_line_feed("csv_text"), "\n")).alias(
        "line_no", "text"
    )
    return deliveries.select(col("file_no").alias("file"), lit(0).alias("split"), lines)


def _compute_running_counts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute per-split running counts from (split ID, first-split flag, quote count), keeping state across batches."""
    last_split_id, last_totals = None, {}
    for batch in batches:
        split_ids, is_first_split, quotes = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        is_split_start = np.concatenate(
            [[split_ids[0] != last_split_id], split_ids[1:] != split_ids[:-1]]
        )

        def accumulate(name: str, values: np.ndarray) -> np.ndarray:
            totals = values.cumsum()
            totals += np.concatenate(
                [[last_totals.get(name, 0)], (values - totals)[is_split_start]]
            )[is_split_start.cumsum()]
            last_totals[name] = totals[-1]
            return totals

        # The header is always a single line, so ignore any quotes in it.
        last_split_id = split_ids[-1]
        quotes = np.where(is_split_start & is_first_split, 0, quotes).astype(np.int64)
        parity = (accumulate("quotes", quotes) - quotes) % 2
        counts = [
            quotes,
            parity,
            accumulate("lines", np.ones_like(quotes)),
            accumulate("odd_lines", parity),
        ]
        yield pa.StructArray.from_arrays(
            counts, ["quotes", "parity", "lines", "odd_lines"]
        )


def with_quote_counts(lines: DataFrame) -> DataFrame:
    """Add each line's quote count and the running counts within its split. Lines must be in their original read order.

    ``parity`` is 1 if an odd number of quotes precedes the line. ``lines`` is the running count of all lines, and
    ``odd_lines`` is the running count of lines with parity 1.
    """
    counts_udf = arrow_udf(
        _compute_running_counts, "quotes long, parity long, lines long, odd_lines long"
    ).asNondeterministic()
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    counted_lines = lines.withColumn(
        "counts", counts_udf(xxhash64(*_SPLIT), col("split") == 0, quote_count)
    )
    return counted_lines.select(*lines.columns, "counts.*")


def _records_started_in_split() -> Column:
    """Count record starts: odd-parity lines if the split starts inside quotes, otherwise even-parity lines."""
    return when(col("split_parity") == 1, col("odd_lines")).otherwise(
        col("lines") - col("odd_lines")
    )


def _compute_split_offsets(counted_lines: DataFrame) -> DataFrame:
    """Compute the starting quote parity and the preceding record count for each split after a file's first."""
    totals = counted_lines.groupBy(_SPLIT).agg(
        F.sum("quotes").alias("quotes"),
        F.max("lines").alias("lines"),
        F.max("odd_lines").alias("odd_lines"),
    )

    def sum_preceding(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("file").orderBy("split")) - count

    with_parity = totals.withColumn("split_parity", sum_preceding(col("quotes")) % 2)
    offsets = with_parity.select(
        *_SPLIT,
        "split_parity",
        sum_preceding(_records_started_in_split()).alias("earlier_records"),
    )
    return offsets.filter("split > 0")


def assign_record_numbers(
    counted_lines: DataFrame, whole_files: bool = False
) -> DataFrame:
    """Add each line's ``record_no`` (0 for the header) and flags for whether it starts and ends inside quotes.

    Unless ``whole_files`` is set, the input is read twice and must already be materialized.
    """
    default_offsets = {"split_parity": 0, "earlier_records": 0}
    if whole_files:
        with_offsets = counted_lines.withColumns(
            {name: lit(value) for name, value in default_offsets.items()}
        )
    else:
        # Materialize the small offsets table so Spark knows its size and broadcasts it instead of shuffling the lines.
        with_offsets = counted_lines.join(
            materialize(_compute_split_offsets(counted_lines), "csv-splits"),
            _SPLIT,
            "left",
        ).fillna(default_offsets)
    quotes_before = col("split_parity") + col("parity")
    return with_offsets.select(
        *_SPLIT,
        "line_no",
        "text",
        (col("earlier_records") + _records_started_in_split() - 1).alias("record_no"),
        (quotes_before % 2 == 1).alias("starts_quoted"),
        ((quotes_before + col("quotes")) % 2 == 1).alias("ends_quoted"),
    )


def _line_content() -> Column:
    """Return the line without the CR of a CRLF record terminator. A CR inside quotes is preserved as data."""
    ends_record = ~col("ends_quoted") & col("text").endswith("\r")
    return when(ends_record, left("text", length("text") - 1)).otherwise(col("text"))


def validate_files(numbered_lines: DataFrame) -> DataFrame:
    """Return each file's ``records`` count if it is valid, otherwise its ``first_bad_record`` and ``problem``.

    Each line is validated independently after balancing its quotes. Records are not reassembled, because an unmatched
    quote can make the rest of a file look like a single record.
    """

    def quote_if(flag_col: str) -> Column:
        return when(col(flag_col), '"').otherwise("")

    line = col("line")
    class_index = regexp_extract(line, r'^("?)([+-]?[0-9]++)\1,', 2).try_cast("int")
    records = (
        numbered_lines.withColumn(
            "line",
            concat(quote_if("starts_quoted"), _line_content(), quote_if("ends_quoted")),
        )
        .groupBy("file", "record_no")
        .agg(
            (
                bool_and(line.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"))
                & ~bool_and("ends_quoted")
            ).alias("quoted_well"),
            (F.sum(length(regexp_replace(line, '"[^"]*+"|[^,"]++', ""))) + 1).alias(
                "fields"
            ),
            bool_or(~col("starts_quoted") & class_index.isNotNull()).alias("has_class"),
        )
    )
    error_reason = (
        when(col("record_no") == 0, None)
        .when(~col("quoted_well"), "quoting")
        .when(col("fields") != len(RECORD), "field_count")
        .when(~col("has_class"), "class_index")
    )
    bad_record_no = when(error_reason.isNotNull(), col("record_no"))
    return records.groupBy("file").agg(
        when(F.count(bad_record_no) == 0, F.max("record_no")).alias("records"),
        F.min(bad_record_no).alias("first_bad_record"),
        min_by(error_reason, bad_record_no).alias("problem"),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null; a quoted empty field becomes ''."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_records(numbered_lines: DataFrame, *key: str) -> DataFrame:
    """Parse the lines of valid files into typed records, keeping the ``key`` columns that identify each record."""
    lines = numbered_lines.filter(col("record_no") > 0).withColumn(
        "text", _line_content()
    )
    is_multiline = col("starts_quoted") | col("ends_quoted")
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "text")))["text"]
    multiline_records = (
        lines.filter(is_multiline)
        .groupBy(*key)
        .agg(array_join(sorted_lines, "\n").alias("text"))
    )
    records = (
        lines.filter(~is_multiline).select(*key, "text").unionByName(multiline_records)
    )

    fields = regexp_extract_all(concat(lit(","), "text"), lit(f",({_FIELD})"), 1).alias(
        "fields"
    )
    typed_cols = [
        _unquote_field(get("fields", position))
        .try_cast(column.dataType)
        .alias(column.name)
        for position, column in enumerate(RECORD)
    ]
    return records.select(*key, fields).select(*key, *typed_cols)
