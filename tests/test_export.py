"""Exported standings read back exactly, in Parquet and CSV, and a rerun replaces the output."""

import pytest

from pitchside.plans.standings import standings_all_seasons
from pitchside.sources import store
from pitchside.sources.archive import read_results


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, data_dir, tmp_path, fmt):
    table = standings_all_seasons(read_results(spark, f"{data_dir}/odd"))
    root = str(tmp_path / fmt)
    back = store.standings_export(table, root, fmt)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert _same(back, table)
    assert back.where("season like '%/%'").count() == table.count()
    # A second export replaces the first for a plain read of the folder.
    smaller = table.where("position = 1")
    again = store.standings_export(smaller, root, fmt)
    assert _same(again, smaller)
    assert spark.read.format(fmt).option("header", True).load(root).count() == smaller.count()


def test_outer_spaces_survive_csv(spark, tmp_path):
    table = spark.createDataFrame([("L", "2018/19", " Foo "), ("L", "2018/19", "Foo")], "league string, season string, team string")
    assert _same(store.standings_export(table, str(tmp_path / "csv"), "csv"), table)


def test_unknown_format_is_rejected(spark, data_dir, tmp_path):
    table = standings_all_seasons(read_results(spark, f"{data_dir}/sf0.001"))
    with pytest.raises(ValueError):
        store.standings_export(table, str(tmp_path / "x"), "json")
