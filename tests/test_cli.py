import pytest

from caseloom.cli import main, get_named_queries
from tests.support import day, write_feed_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_daily_loads_mock_feed_incrementally(run, feed_dir, tmp_path):
    path_args = ["--feed", feed_dir, "--output", tmp_path / "out"]
    assert run("generate", "--feed", feed_dir, "--start", day(0), "--days", 2)[0] == 0
    assert run("daily", *path_args, "--start", day(0))[0] == 0

    exit_code, output = run("daily", *path_args, "--start", day(0), "--catch-up")
    assert exit_code == 0
    assert "2024-01-01" not in output and "|2024-01-02|   done|     100|" in output

    exit_code, output = run("daily", *path_args, "--start", day(0))
    assert exit_code == 1
    assert "has no file health_data_20240103.csv" in output


def test_rejected_file_is_reported_by_check_and_fails_backfill(run, feed_dir, tmp_path):
    write_feed_file(feed_dir, day(0), "P1", header="patient_id")
    assert "age,gender" in run("check", "--feed", feed_dir)[1]
    assert "string" in run("check", "--feed", feed_dir, "--types")[1]
    exit_code, output = run(
        "backfill", "--feed", feed_dir, "--output", tmp_path / "out"
    )
    assert exit_code == 1 and "rejected" in output


def test_watch_ingests_available_files(spark, run, feed_dir, tmp_path):
    write_feed_file(feed_dir, day(0), "P1,41,F,A10,Asthma,")
    assert run("watch", "--feed", feed_dir, "--output", tmp_path / "out")[0] == 0
    assert spark.read.parquet(str(tmp_path / "out" / "cleaned_records")).count() == 1


def test_queries_are_listed_shown_and_saved(spark, run, awkward_dir, tmp_path):
    assert len(run("queries")[1].splitlines()) == len(get_named_queries())
    assert "place" in run("query", "top_diseases", "--tables", awkward_dir)[1]
    run("query", "top_diseases", "--tables", awkward_dir, "--save", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() > 3
