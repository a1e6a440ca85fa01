"""The command-line entry point runs a query and lists only queries it can run."""

from strata.__main__ import main


def test_cli_runs_a_query(spark, small_dir, tmp_path, capsys):
    previous = spark.conf.get("strata.lake.dir")
    try:
        main(["query", "weekly_trends", "--data", small_dir, "--lake", str(tmp_path / "lake"), "--show", "3"])
    finally:
        spark.conf.set("strata.lake.dir", previous)
    out = capsys.readouterr().out
    assert "week_start" in out and "weekly_active_users" in out
