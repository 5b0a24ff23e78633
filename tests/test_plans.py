"""Physical plans: row-level queries stay in the JVM and read only the columns they use."""

from __future__ import annotations

import re

import pytest
from tables import SMALL

from prepframe.plans import house, passenger

ROW_LEVEL = [
    (house.house_rule_check, {"id", "sale_price", "lot_area", "total_bsmt_sf", "gr_liv_area", "first_flr_sf",
                              "year_built", "yr_sold"}),
    (house.house_zscores, {"id", "sale_price", "gr_liv_area", "lot_area", "total_bsmt_sf", "garage_area"}),
    (house.house_log_features, {"id", "lot_area", "gr_liv_area", "lot_frontage", "mas_vnr_area", "total_bsmt_sf",
                                "garage_area", "sale_price"}),
    (house.house_price_midranks, {"id", "sale_price"}),
    (house.house_frontage_group_median, {"id", "lot_frontage", "neighborhood"}),
    (passenger.passenger_relabel, {"row_id", "pclass", "survived"}),
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query,columns", ROW_LEVEL, ids=[q.__name__ for q, _ in ROW_LEVEL])
def test_no_python_and_pruned_scan(spark, query, columns):
    plan = _plan(query(spark, SMALL))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    read = set()
    for path, schema in re.findall(r"Location: [^\[\n]*\[([^\]\n]*)\].*ReadSchema: struct<([^>]*)>", plan):
        if SMALL in path:  # statistics that the query wrote itself have columns of their own
            read |= {field.split(":")[0] for field in schema.split(",")}
    assert read and read <= columns, read - columns


def test_rule_filter_reaches_the_scan(spark):
    df = house.house_rule_check(spark, SMALL).where("r1")
    assert "PushedFilters: [IsNotNull(sale_price)" in _plan(df)
