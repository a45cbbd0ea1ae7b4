import pytest

from langcensus import cli
from tests.support import write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_and_capture(*args):
        cli.main(args)
        return capsys.readouterr().out

    return run_and_capture


def test_list_shows_every_job_with_description(run):
    lines = run("list").splitlines()
    assert len(lines) > 70 and all(line.endswith(".") for line in lines)
    assert not any(line.startswith("graph_inputs") for line in lines)


def test_built_catalogue_can_be_queried_by_name(run, small_dir, tmp_path):
    warehouse_args = ("--warehouse", str(tmp_path))
    assert "glottocode" in run(
        "run", "build_catalogue", "--data", small_dir, *warehouse_args
    )
    assert "1 rows in" in run(
        "run", "language_count", "--data", small_dir, "--save", "csv", *warehouse_args
    )
    assert {"catalogue", "exports/language_count"} <= {
        line.split()[0] for line in run("tables", *warehouse_args).splitlines()
    }
    assert "preservation_coefficient" in run(
        "sql", "SELECT * FROM preservation_monitor", *warehouse_args
    )


def test_stream_processes_available_data_and_terminates(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        languages=[{"iso639_3": "aaa"}],
        people_groups=[{"rol3": "AAA"}],
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "0.parquet").hardlink_to(f"{data_dir}/people_groups.parquet")
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    with pytest.raises(SystemExit, match="--data"):
        run(
            "stream",
            "speaker_totals",
            "--feed",
            str(tmp_path / "feed"),
            *warehouse_args,
        )
    run(
        "stream",
        "speaker_totals",
        "--feed",
        str(tmp_path / "feed"),
        "--data",
        data_dir,
        *warehouse_args,
    )
    assert "aaa" in run("sql", "SELECT * FROM live_speakers", *warehouse_args)
