from tabulyst import cli
from tabulyst.plans import all_jobs
from tabulyst.sources.sinks import read_published_table


def test_no_arguments_lists_all_jobs_with_descriptions(capsys):
    cli.main([])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == sorted(all_jobs())


def test_job_output_is_published_as_result_table(
    spark, tiny_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["device_lcd_counts", tiny_dir, "--output", str(tmp_path)])
    assert "yellow" in capsys.readouterr().out
    assert read_published_table(spark, str(tmp_path), "result").columns == [
        "lcd",
        "devices",
    ]
