import pytest

from replygate import cli, schemas
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import make_df

# Synthetic data: question 6 has no reference answer, so it can never pass the quality gate.
SAMPLE_CSV = (
    "class,title,content,answer\n" + "1,why,,a b c d e f g h i j\n" * 5 + "2,how,,\n"
)


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "questions.csv").write_text(SAMPLE_CSV)
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(command.format(tmp=tmp_path).split())
    )


def test_streaming_commands_load_csv_and_store_answers(run, site, capsys):
    run("load {tmp}/site {tmp}/in")
    run("dispatch {tmp}/site --seed 1 --draws 40")
    run("service {tmp}/site --stand-in")
    assert "llm-worker" in capsys.readouterr().out
    run("gate {tmp}/site --retry-limit 0")
    run("service {tmp}/site --stand-in")
    assert set(to_tuples(site.answers.keys())) == {("4",), ("5",)}

    run("redrive {tmp}/site")
    run(
        "loop {tmp}/site --client replygate.inference.stand_in:StandInClient --retry-limit 1"
    )
    assert set(to_tuples(site.answers.keys())) == {("3",), ("4",), ("5",)}


def test_daily_processes_completed_days_and_purge_removes_orphans(spark, run, site):
    run("load {tmp}/site {tmp}/in")
    run("dispatch {tmp}/site --seed 1 --draws 40")
    site.answers.upsert(
        make_df(spark, schemas.ANSWERS, [("99", "deleted since", "old", 1.0)]),
        "earlier",
    )
    for cutoff, expected_ids in [
        ("2000-01-01", ["99"]),
        ("9999-01-01", ["4", "5", "99"]),
    ]:
        run(f"daily {{tmp}}/site --stand-in --retry-limit 0 --before {cutoff}")
        assert_rows_equal(
            site.answers.read().select("question_id"), list(zip(expected_ids))
        )
    run("purge {tmp}/site")
    assert_rows_equal(site.answers.read().select("question_id"), [("4",), ("5",)])


def test_filtered_loop_output_feeds_monitors_and_backfill(spark, run, site, tmp_path):
    run("load {tmp}/site {tmp}/in")
    run("dispatch {tmp}/site --seed 1 --draws 40")
    pending = site.topic(schemas.PENDING_TOPIC)
    pending.publish(pending.read(), "every request once more")
    site.answers.upsert(
        make_df(spark, schemas.ANSWERS, [("5", "why", "old", 1.0)]),
        "answered meanwhile",
    )
    run("loop {tmp}/site --stand-in --retry-limit 1 --skip-answered --drop-redelivered")

    run("read {tmp}/site generations --output {tmp}/replies")
    run(
        "monitor {tmp}/site draw-tracker --retry-limit 1 --feed {tmp}/replies --output {tmp}/draws"
    )
    draws = spark.read.parquet(f"{tmp_path}/draws")
    expected_statuses = {
        "1": "rejected",
        "2": "rejected",
        "3": "accepted",
        "4": "accepted",
        "6": "rejected",
    }
    assert set(to_tuples(draws.select("question_id", "status"))) == set(
        expected_statuses.items()
    )
    assert (
        site.topic(schemas.ACCEPTED_TOPIC).read().count()
        == draws.filter("status = 'accepted'").count()
    )

    run("monitor {tmp}/site repeat-rejections --output {tmp}/alerts")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/alerts").select("question_id"),
        [("1",), ("2",), ("6",)],
    )
    run("export {tmp}/site {tmp}/data")
    run("query draw_audit {tmp}/data --output {tmp}/audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert_rows_equal(
        *[
            df.filter("status = 'accepted'").select("trace_id")
            for df in (audit_df, draws)
        ]
    )

    run("compact {tmp}/site")
    run("rescore {tmp}/site --output {tmp}/failing")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/failing"), [("5", 1.0, 0.0, "fails")]
    )
    run("backfill {tmp}/copy --generations {tmp}/replies")
    run("read {tmp}/copy answers --output {tmp}/copied")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/copied").select("question_id"), [("3",), ("4",)]
    )


def test_batch_commands_answer_export_and_import(spark, run, tmp_path, site):
    run(
        "answer {tmp}/batch --deliveries {tmp}/in --stand-in --run first --threshold 0.6"
    )
    run("read {tmp}/batch answers --output {tmp}/export")
    run("import {tmp}/site answers {tmp}/export")
    assert_rows_equal(site.answers.keys(), [("2",), ("3",), ("4",), ("5",)])

    run("ask {tmp}/batch --stand-in --run rest --max-tokens 1 --output {tmp}/rest")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rest").select("question_id", "answer_llm"),
        [("1", "h"), ("6", "how")],
    )


def test_query_command_prints_results(run, small_dir, capsys):
    run(f"query decode_messages {small_dir}")
    assert schemas.PENDING_TOPIC in capsys.readouterr().out


def test_query_help_lists_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "rouge_l_f1 Each reply's ROUGE-L F1" in " ".join(
        capsys.readouterr().out.split()
    )


@pytest.mark.parametrize(
    "option",
    ["--threshold 50", "--retry-limit -1", "--max-concurrent-calls 0", "--wave-size 0"],
)
def test_invalid_option_raises_before_any_model_call(run, site, option):
    with pytest.raises(ValueError, match=option.split()[1]):
        run(f"answer {{tmp}}/site --stand-in --run first {option}")
    assert not site.home.exists()
