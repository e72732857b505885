"""The command-line entry runs jobs with folders given as arguments."""

from ledgerflow import cli


def test_read_csv_from_argument_folder(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up export records.
    (folder / "export_1.csv").write_text('1,"Roe, Ann",Peru\n\n2,Li,\n', encoding="utf-8")
    out = str(tmp_path / "out")
    cli.main(["read-csv", "--input", str(folder), "--output", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("1", "Roe, Ann", "Peru"), ("2", "Li", None)]


def test_run_job_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["run", "current_addresses", "--source", sf0001, "--output", out])
    assert spark.read.parquet(out).columns == ["customerId", "address", "effectiveDate"]


def test_lists_jobs():
    assert "order_analytics_report" in cli.job_names()


def test_route_landing_to_csv(spark, sf0001, tmp_path):
    from ledgerflow.plans import landing
    acc, hold = str(tmp_path / "acc"), str(tmp_path / "hold")
    cli.main(["route-landing", "--source", sf0001, "--accepted", acc, "--hold", hold,
              "--format", "csv"])
    back = landing.read_routed(spark, acc, hold, file_format="csv")
    assert back.count() == spark.read.parquet(f"{sf0001}/sale_landing.parquet").count()
