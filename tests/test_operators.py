"""Column functions and table operators on small made-up rows."""

import pytest
from pyspark.sql import Window, functions as F

from estate_audit import schemas
from estate_audit.functions.numbers import digits_to_int, to_int_or_zero
from estate_audit.functions.usage import RANK_SYMBOLS, rank_symbol, result_symbol, symbol_rank
from estate_audit.operators.columns import (
    conform_columns, empty_report, ensure_columns, fill_blanks, normalize_headers, order_columns, prune_columns,
)
from estate_audit.operators.rows import global_position
from estate_audit.sources.exports import MissingExport, first_available_source


def test_symbols_and_ranks_round_trip(spark):
    df = spark.createDataFrame([(r,) for r in range(-1, 6)], "rank int")
    rows = df.select("rank", rank_symbol("rank").alias("s")).select("rank", "s", symbol_rank("s").alias("back"))
    for r in rows.collect():
        expected = RANK_SYMBOLS.get(r["rank"], "")
        assert r.s == expected
        assert r.back == (r["rank"] if 1 <= r["rank"] <= 4 else 0)
    words = spark.createDataFrame([("USED",), ("Historical",), ("x",), (None,)], "w string")
    assert [r[0] for r in words.select(result_symbol("w")).collect()] == ["+", "~", "", ""]


def test_loose_integers(spark):
    df = spark.createDataFrame([(v,) for v in ["8.9", "-2.7", "1e2", "", "x", None]], "v string")
    assert [r[0] for r in df.select(to_int_or_zero("v")).collect()] == [8, -2, 100, 0, 0, 0]
    df = spark.createDataFrame([(v,) for v in ["2", "2.0", "-1", " 2", None]], "v string")
    assert [r[0] for r in df.select(digits_to_int("v", 1)).collect()] == [2, 1, 1, 1, 1]


def test_column_layout_helpers(spark):
    df = spark.createDataFrame([(" 1", "a", 3)], ["Total Cores ", "b", "c"])
    df = normalize_headers(df)
    assert df.columns == ["total cores", "b", "c"]
    df = prune_columns(ensure_columns(df, schemas.struct(("z", schemas.L), ("b", schemas.S))), ["c", "absent"])
    assert df.columns == ["total cores", "b", "z"]
    assert order_columns(df, ["z", "missing"]).columns == ["z", "b", "total cores"]
    conformed = conform_columns(df.withColumnRenamed("total cores", "n"), schemas.struct(("n", schemas.L), ("q", schemas.S)))
    assert conformed.collect()[0].asDict() == {"n": 1, "q": None}
    filled = fill_blanks(conformed).collect()[0]
    assert (filled.n, filled.q) == (1, "")
    empty = empty_report(spark, schemas.CLUSTERS_FIXED, ["opt.a"])
    assert empty.count() == 0 and empty.columns[-1] == "opt.a"


def test_global_position_matches_a_single_window(spark):
    df = spark.range(0, 2500).select(
        (F.col("id") % 3).alias("g"), F.lit("f").alias("file"), ((F.col("id") * 7919) % 2500).alias("row"))
    numbered = global_position(df.withColumn("block", F.floor(F.col("row") / 100)),
                               order=["g", "file", "row"], bucket=["g", "file", "block"])
    expected = df.withColumn("position", F.row_number().over(Window.orderBy("g", "file", "row")))
    assert sorted(numbered.select("g", "row", "position").collect()) == sorted(
        expected.select("g", "row", "position").collect())


def test_first_available_source(spark, tmp_path):
    present = tmp_path / "all_devices.json"
    present.write_text("[]")
    assert first_available_source(spark, [(str(tmp_path / "virtual_devices.json"), None),
                                           (str(present), None)]) == (1, str(present))
    with pytest.raises(MissingExport):
        first_available_source(spark, [(str(tmp_path / "nothing.json"), None)])


def test_is_blank_rename_and_option_facts(spark):
    from estate_audit.functions.numbers import is_blank
    from estate_audit.operators.columns import rename_columns
    from estate_audit.operators.options import attach_symbols, option_facts

    df = spark.createDataFrame([(0, "", False), (3, "x", True), (None, None, None)], "n long, s string, b boolean")
    got = df.select(is_blank("n", schemas.L).alias("n"), is_blank("s", schemas.S).alias("s"),
                    is_blank("b", schemas.B).alias("b")).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (False, False, False), (True, True, True)]
    assert rename_columns(df, {"n": "count", "absent": "x"}).columns == ["count", "s", "b"]

    facts = spark.createDataFrame([("vm-1", "a.b", 4), ("vm-1", "c", 2), ("vm-2", "c", 0)],
                                  "virtual_device string, option string, rank int")
    entities = spark.createDataFrame([("vm-1",), ("vm-2",), ("vm-3",)], "virtual_device string")
    wide = attach_symbols(entities, "virtual_device", facts, ["a.b", "c"])
    back = option_facts(wide, ["virtual_device"], ["a.b", "c"])
    assert sorted(tuple(r) for r in back.collect()) == [("vm-1", "a.b", 4, "+"), ("vm-1", "c", 2, "#")]
