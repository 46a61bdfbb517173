"""The command line rebuilds chosen layers in order and rejects unknown layer names."""

import pytest
from pyspark.errors import AnalysisException

from contrail.__main__ import main


def test_refresh_command(spark, small_dir, capsys):
    assert main(["refresh", "--input", small_dir, "--profile", "direct", "gold", "bronze"]) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert [line.split(":")[0] for line in out] == ["direct bronze", "direct gold"]


def test_unknown_layer_is_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        main(["refresh", "--input", small_dir, "platinum"])


def test_refresh_from_a_csv_file(spark, small_dir, tmp_path, capsys):
    path = str(tmp_path / "flights.csv")
    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    flights.write.csv(path, header=True, escape='"')
    assert main(["refresh", "--csv", path, "--profile", "direct", "bronze"]) == 0
    assert capsys.readouterr().out.strip() == f"direct bronze: {flights.count()} rows"


def test_missing_csv_file_is_rejected(spark, tmp_path):
    with pytest.raises(AnalysisException):
        main(["refresh", "--csv", str(tmp_path / "none.csv")])
