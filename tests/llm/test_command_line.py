from langcensus.llm import __main__ as command_line
from tests.support import read_records


def test_cli_writes_job_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        [
            "link_similar_vectors",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result.parquet"),
        ]
    )
    assert len(command_line.JOBS) == 10
    assert len(read_records(tmp_path, "result")) == len(
        read_records(small_dir, "embeddings")
    )
