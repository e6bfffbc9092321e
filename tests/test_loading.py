from random import Random

import pytest
from py4j.protocol import CALL_COMMAND_NAME

from replygate import schemas
from replygate.plans.loading import load_csv_folder, read_csv_folder
from replygate.queries import corpus as queries
from replygate.sources import csv_files
from replygate.sources.workspace import materialize
from tests import naive
from tests.compare import assert_rows_equal, records
from tests.helpers import make_df, settings, read_table_rows


def generate_fuzzed_files(count: int) -> list[dict]:
    """Generate valid CSV files and apply a random single-character mutation to every second one."""
    rng = Random(5)
    fields = [
        "",
        "a",
        " b ",
        "c\\",
        "é\rx",
        '""',
        '"a,b"',
        '"\n"',
        '"x\r\n\r\ny"',
        '"""\n"""',
        '"1,a,b,c\n2,a,b,c"',
    ]
    fields += [
        "\r",
        " ",
        "#",
        "\0",
        "\\N",
        '""""',
        '""""""',
        '"\\"',
        '"a"",""b"',
        '"\r"',
        '" "',
        '"\0"',
    ]
    classes = ["1", '"7"', "-3", "+04", "2147483647", "0" * 20 + "5"]
    files = []
    for i in range(count):
        line_ending = rng.choice(["\n", "\r\n"])
        rows = [
            ",".join([rng.choice(classes), *rng.choices(fields, k=3)])
            for _ in range(rng.randint(0, 9))
        ]
        text = line_ending.join([rng.choice(["h", '"h', ""]), *rows]) + rng.choice(
            [line_ending, ""]
        )
        position = rng.randint(0, len(text))
        mutated_text = (
            text[:position]
            + rng.choice(['"', ",", "\n", "\r", " ", ""])
            + text[position + 1 :]
        )
        files.append({"file_no": i - 5, "csv_text": mutated_text if i % 2 else text})
    return files


def naive_validate_files(files: list[dict]) -> list[tuple]:
    parsed = {file["file_no"]: naive.parse_csv(file["csv_text"]) for file in files}
    return [
        (
            (file_no, None, len(rows) + 1, error)
            if error
            else (file_no, len(rows), None, None)
        )
        for file_no, (rows, error) in parsed.items()
    ]


def values(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


@pytest.fixture
def tiny_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.mark.usefixtures("tiny_batches")
def test_validation_and_parsing_match_sequential_reader_across_batch_boundaries(spark):
    files = generate_fuzzed_files(2_000)
    lines_df = csv_files.read_table_lines(
        make_df(spark, schemas.CORPUS_FILES, values(files))
    )
    expected = naive_validate_files(files)
    assert {row[3] for row in expected} == {
        None,
        "quoting",
        "field_count",
        "class_index",
    }
    numbered_df = csv_files.assign_record_numbers(
        csv_files.with_quote_counts(lines_df), whole_files=True
    )
    assert_rows_equal(csv_files.validate_files(numbered_df), expected)

    parsed = {file["file_no"]: naive.parse_csv(file["csv_text"]) for file in files}
    valid_files = {
        file_no: rows for file_no, (rows, error) in parsed.items() if not error
    }
    loaded_df = csv_files.parse_records(
        numbered_df.filter(numbered_df.file.isin(list(valid_files))),
        "file",
        "record_no",
    )
    assert_rows_equal(
        loaded_df,
        [
            (file_no, record_no, *row)
            for file_no, rows in valid_files.items()
            for record_no, row in enumerate(rows, 1)
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster", "tiny_batches")
def test_files_split_across_tasks_match_sequential_reader(
    spark, site, folder, monkeypatch
):
    def materialize_with_small_splits(df, purpose):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
            materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    files = generate_fuzzed_files(30)
    materialized_dfs = []
    csv_files.write_csv_files(
        make_df(spark, schemas.CORPUS_FILES, values(files)), folder / "in"
    )
    monkeypatch.setattr(
        "replygate.plans.loading.materialize", materialize_with_small_splits
    )
    load_csv_folder(folder / "in", site.corpus)
    [lines_df] = materialized_dfs
    assert lines_df.filter("split > 0").count() > 50
    assert_rows_equal(site.corpus.read(), values(naive.append_to_corpus([], files)))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_loading_queries_match_sequential_reader(spark, request, data):
    data_dir = request.getfixturevalue(data)
    files = read_table_rows(data_dir, "corpus_files")
    assert_rows_equal(
        queries.csv_file_check(spark, data_dir), naive_validate_files(files)
    )
    expected = naive.append_to_corpus(read_table_rows(data_dir, "corpus"), files)
    assert_rows_equal(queries.corpus_load(spark, data_dir), values(expected))


def test_ingest_preserves_file_and_record_numbers_and_initial_ids_start_at_one(
    spark, odd_dir
):
    files = read_table_rows(odd_dir, "corpus_files")
    parsed = {file["file_no"]: naive.parse_csv(file["csv_text"]) for file in files}
    valid_files = {
        file_no: rows for file_no, (rows, error) in parsed.items() if not error
    }
    expected = [
        (file_no, record_no, *row)
        for file_no, rows in valid_files.items()
        for record_no, row in enumerate(rows, 1)
    ]
    assert_rows_equal(queries.corpus_csv_ingest(spark, odd_dir), expected)
    assert_rows_equal(
        queries.corpus_serial_ids(spark, odd_dir),
        values(naive.append_to_corpus([], files)),
    )


def test_interrupted_load_resumes_without_duplicates(
    site, folder, tmp_path, monkeypatch
):
    inbox = tmp_path / "in"
    inbox.mkdir()
    long_answer = 'say "x",\n' * 30_000
    (inbox / "b.csv").write_text(
        'h\n1,first,,"{}"\n2,second,,\n'.format(long_answer.replace('"', '""'))
    )
    (inbox / "c bad.csv").write_text("h\n1,fine,,\nx,broken,,\n")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(site.corpus, "append", raise_interrupted)
        load_csv_folder(folder / "in", site.corpus)
    assert site.corpus.read().count() == 0

    (inbox / "a.csv").write_text("h\n3,third,,\n")
    [rejected] = records(
        load_csv_folder(folder / "in", site.corpus).dropna(subset=["problem"])
    )
    assert rejected["file"].endswith("bad.csv")
    assert (rejected["first_bad_record"], rejected["problem"]) == (2, "class_index")
    expected = [
        (1, 1, "first", None, long_answer),
        (2, 2, "second", None, None),
        (3, 3, "third", None, None),
    ]
    assert_rows_equal(site.corpus.read(), expected)

    (inbox / "c bad.csv").write_text("h\n4,corrected,,\n")
    load_csv_folder(folder / "in", site.corpus)
    assert_rows_equal(site.corpus.read(), [*expected, (4, 4, "corrected", None, None)])


def test_loaded_files_are_not_reread_and_skipped_files_are_reported(
    site, folder, tmp_path, monkeypatch
):
    inbox = tmp_path / "in"
    opened_uris = []
    original_read = csv_files.lines_of_files
    (inbox / "_old").mkdir(parents=True)
    for name in ("a.csv", "b [1] {x,y} 100%*é.csv", "_b.csv", "_old/c.csv"):
        (inbox / name).write_text("h\n1,question,,\n")
    for name in ("d.csv", "_SUCCESS"):
        (inbox / name).touch()
    load_csv_folder(folder / "in", site.corpus)
    assert site.corpus.read().count() == 2

    (inbox / "a.csv").write_text("h\n2,another,,\n3,and another,,\n")
    monkeypatch.setattr(
        csv_files,
        "lines_of_files",
        lambda spark, uris: opened_uris.extend(uris) or original_read(spark, uris),
    )
    report = records(load_csv_folder(folder / "in", site.corpus))
    expected_problems = {
        "a.csv": "changed",
        "_b.csv": "hidden_name",
        "c.csv": "hidden_name",
        "d.csv": "empty",
    }
    assert {
        row["file"].rpartition("/")[2]: row["problem"] for row in report
    } == expected_problems
    assert opened_uris == [] and site.corpus.read().count() == 2


def write_inbox_files(inbox, count: int) -> None:
    for file_no in range(count):
        (inbox / f"file_no={file_no}").mkdir(parents=True)
        (inbox / f"file_no={file_no}" / "a.csv").write_text("h\n1,question,,\n")


def test_file_listing_avoids_per_file_py4j_calls(spark, folder, tmp_path, monkeypatch):
    write_inbox_files(tmp_path / "in", 1_000)
    (tmp_path / "in" / "empty" / "inside").mkdir(parents=True)
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )
    files = list((folder / "in").walk())

    assert (
        0
        < sum(command.startswith(CALL_COMMAND_NAME) for command in commands)
        < len(files)
    )
    expected = [
        (
            f"file:{path}",
            path.parts[-2:],
            path.stat().st_size,
            path.stat().st_mtime_ns // 1_000_000,
        )
        for path in tmp_path.rglob("*.csv")
    ]
    assert sorted(files) == sorted(expected)


def test_small_files_are_packed_into_few_partitions(spark, folder, tmp_path):
    write_inbox_files(tmp_path / "in", 200)
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        loaded_df = read_csv_folder(folder / "in")
    assert loaded_df.count() == 200
    assert len([file for file in loaded_df.inputFiles() if "csv-lines" in file]) == 2
