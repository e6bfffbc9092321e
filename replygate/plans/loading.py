"""Incrementally load CSV files into the corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replygate import schemas
from replygate.operators.ordered import with_running_aggregates
from replygate.operators.skew import lookup_join
from replygate.session import lent_settings, run_concurrently
from replygate.sources import csv_files
from replygate.sources.files import ListedFile, Location
from replygate.sources.tables import LogTable, unique_label
from replygate.sources.workspace import materialize

# With the default 4 MB file open cost, Spark would start a task and write an output file for every 32 small inputs.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def file_ledger(corpus: LogTable) -> LogTable:
    """Return the ledger of all files seen by a load, with each file's rejection reason or assigned id range."""
    return LogTable(corpus.folder / "_loads" / "files", schemas.LOADED_FILES)


def _get_max_id(corpus: LogTable, ledger: LogTable) -> int:
    reserved_max_ids = (
        ledger.read()
        .where(col("records") > 0)
        .select(col("id_offset") + col("records"))
    )
    return (
        corpus.read()
        .select("id")
        .union(reserved_max_ids)
        .agg(coalesce(F.max("id"), lit(0)))
        .first()[0]
    )


def _with_id_offsets(files: DataFrame, max_id: int) -> DataFrame:
    """Add ``id_offset``: a record's id is its file's offset plus its position in the file."""
    numbered = files.withColumn("file_no", csv_files.extract_file_number())
    running_totals = with_running_aggregates(
        numbered, [], ["file_no", "file"], before={"earlier": (F.sum, col("records"))}
    )
    return running_totals.withColumn(
        "id_offset", when(col("problem").isNull(), col("earlier") + max_id)
    )


def _filter_loadable_files(files: DataFrame) -> DataFrame:
    return files.where(col("problem").isNull())


def _join_lines_to_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    return lookup_join(lines, files, ["file"], "inner", "line_no")


def _get_unreadable_reason(file: ListedFile) -> str | None:
    """Return the reason Spark's readers would silently skip the file, if any."""
    if any(
        name.startswith(("_", ".")) or name.endswith("._COPYING_")
        for name in file.names
    ):
        return "hidden_name"
    return None if file.size_bytes else "empty"


def _list_input_files(folder: Location) -> DataFrame:
    """Recursively list the files in a folder without opening them, excluding ``_SUCCESS`` markers."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.LISTED_FILES))
    files = [file for file in folder.walk() if file.names[-1] != "_SUCCESS"]
    rows = [
        dict(
            zip(
                schema.names,
                (
                    file.uri,
                    file.size_bytes,
                    file.modified_ms,
                    _get_unreadable_reason(file),
                ),
            )
        )
        for file in files
    ]
    return folder.spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _read_annotated_lines(files: DataFrame) -> DataFrame:
    uris = [file for (file,) in files.select("file").collect()]
    lines = csv_files.with_quote_counts(
        csv_files.lines_of_files(files.sparkSession, uris)
    )
    # File splits depend on the available executors, so materialize the lines before reading them twice.
    with lent_settings(files.sparkSession, _SMALL_FILE_SETTINGS):
        lines = materialize(lines, "csv-lines")
    return csv_files.assign_record_numbers(
        lines, whole_files=not lines.agg(F.max("split")).first()[0]
    )


def read_csv_folder(folder: Location) -> DataFrame:
    """Parse the valid CSV files under a folder into records with ``file`` and ``record_no``, without loading them."""
    lines = _read_annotated_lines(_filter_loadable_files(_list_input_files(folder)))
    files = materialize(csv_files.validate_files(lines), "csv-files")
    return csv_files.parse_records(
        _join_lines_to_files(_filter_loadable_files(files), lines), "file", "record_no"
    )


def _check_against_ledger(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set ``has_ids`` for files assigned ids by an earlier load, and mark those modified since then as 'changed'."""
    file_version = struct("size_bytes", "modified_ms")
    previous_versions = _filter_loadable_files(ledger).select(
        "file", file_version.alias("earlier")
    )
    is_changed = col("earlier.size_bytes").isNotNull() & (
        col("earlier") != file_version
    )
    status_columns = {
        "has_ids": isnotnull("earlier"),
        "problem": when(is_changed, "changed").otherwise(col("problem")),
    }
    return (
        listing.join(previous_versions, "file", "left")
        .withColumns(status_columns)
        .drop("earlier")
    )


def load_csv_folder(folder: Location, corpus: LogTable) -> DataFrame:
    """Append the CSV files under a folder that have not been loaded yet, and return this load's ledger rows.

    Each file is loaded or rejected in full. Rejected files are revalidated by the next load, and loaded files are never
    reopened. Skipped files are also reported, as 'changed' (replaced since they were loaded), 'hidden_name' or
    'empty'.

    Records get consecutive ids after the maximum in the corpus, ordered by any ``file_no=N`` in the file's path, then
    the path, then the position in the file. The ids are reserved in the ledger before the rows are written, so a load
    interrupted between the two steps resumes with the same ids.
    """
    ledger = file_ledger(corpus)
    version = ledger.version()
    files = _check_against_ledger(_list_input_files(folder), ledger.read())
    loaded_files = _filter_loadable_files(
        ledger.read_segments(
            *[segment for segment in ledger.segments() if corpus.find(segment.label)]
        )
    )
    pending_files = _filter_loadable_files(files).join(
        loaded_files.select("file"), "file", "left_anti"
    )
    lines, max_id = run_concurrently(
        folder.spark,
        lambda: _read_annotated_lines(pending_files),
        lambda: _get_max_id(corpus, ledger),
    )

    validated_files = csv_files.validate_files(lines).join(
        files.where("NOT has_ids").drop("problem"), "file"
    )
    ledger_entries = _with_id_offsets(
        validated_files.unionByName(files.dropna(subset=["problem"]), True), max_id
    )
    new_segment = ledger.append(
        ledger_entries, unique_label("load"), version, source=folder.path
    )
    for segment in ledger.segments():
        if (
            segment.facts["source"] == folder.path
            and segment.number <= new_segment.number
            and not corpus.find(segment.label)
        ):
            segment_lines = _join_lines_to_files(
                _filter_loadable_files(ledger.read_segments(segment)).select(
                    "file", "id_offset"
                ),
                lines,
            )
            lines_with_ids = segment_lines.withColumn(
                "id", col("id_offset") + col("record_no")
            )
            corpus.append(csv_files.parse_records(lines_with_ids, "id"), segment.label)
    return ledger.read_segments(new_segment)
