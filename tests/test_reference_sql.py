"""Each query that plain SQL can state is compared with its DuckDB formulation."""

from __future__ import annotations

import pytest
from tables import MEDIUM, ODD, assert_same_rows, duck, to_pandas

from prepframe.plans import house, house_sql, passenger, passenger_sql

CASES = [
    (house.house_tukey_fences, house_sql.TUKEY_FENCES_SQL),
    (house.house_price_midranks, house_sql.PRICE_MIDRANKS_SQL),
    (house.house_quality_frequency, house_sql.QUALITY_FREQUENCY_SQL),
    (house.house_price_by_neighborhood, house_sql.PRICE_BY_NEIGHBORHOOD_SQL),
    (house.house_sales_by_district_year, house_sql.SALES_BY_DISTRICT_YEAR_SQL),
    (house.house_rule_check, house_sql.RULE_CHECK_SQL),
    (house.house_rows_by_violations, house_sql.ROWS_BY_VIOLATIONS_SQL),
    (house.house_zscores, house_sql.ZSCORES_SQL),
    (house.house_frontage_group_median, house_sql.FRONTAGE_GROUP_MEDIAN_SQL),
    (house.house_top_neighborhoods, house_sql.TOP_NEIGHBORHOODS_SQL),
    (house.house_price_histogram, house_sql.PRICE_HISTOGRAM_SQL),
    (passenger.passenger_crosstab_margins, passenger_sql.CROSSTAB_MARGINS_SQL),
    (passenger.passenger_survival_rate, passenger_sql.SURVIVAL_RATE_SQL),
    (passenger.passenger_relabel, passenger_sql.RELABEL_SQL),
    (passenger.passenger_family_survival, passenger_sql.FAMILY_SURVIVAL_SQL),
    (house.house_missing_report, house_sql.MISSING_REPORT_SQL),
    (house.house_distinct_counts, house_sql.DISTINCT_COUNTS_SQL),
    (house.house_dominant_share, house_sql.DOMINANT_SHARE_SQL),
    (house.house_table_overview, house_sql.TABLE_OVERVIEW_SQL),
    (house.house_price_by_month, house_sql.PRICE_BY_MONTH_SQL),
    (house.house_violation_summary, house_sql.VIOLATION_SUMMARY_SQL),
    (house.house_fill_absent, house_sql.FILL_ABSENT_SQL),
    (house.house_price_by_flag, house_sql.PRICE_BY_FLAG_SQL),
    (house.house_minmax, house_sql.MINMAX_SQL),
    (passenger.passenger_survival_percent, passenger_sql.SURVIVAL_PERCENT_SQL),
    (passenger.passenger_boat_leakage, passenger_sql.BOAT_LEAKAGE_SQL),
    (passenger.passenger_age_by_class, passenger_sql.AGE_BY_CLASS_SQL),
    (passenger.passenger_load_clean, passenger_sql.LOAD_CLEAN_SQL),
    (passenger.passenger_numeric_summary, passenger_sql.NUMERIC_SUMMARY_SQL),
    (passenger.passenger_missing_report, passenger_sql.MISSING_REPORT_SQL),
    (house.house_describe_numeric, house_sql.DESCRIBE_NUMERIC_SQL),
    (house.house_log_features, house_sql.LOG_FEATURES_SQL),
    (house.house_winsorize, house_sql.WINSORIZE_SQL),
    (house.house_neighborhood_order, house_sql.NEIGHBORHOOD_ORDER_SQL),
    (house.house_ordinal_codes, house_sql.ORDINAL_CODES_SQL),
    (house.house_one_hot, house_sql.ONE_HOT_SQL),
    (house.house_top_levels, house_sql.TOP_LEVELS_SQL),
    (passenger.passenger_fill_fare_port, passenger_sql.FILL_FARE_PORT_SQL),
    (passenger.passenger_group_mode_embarked, passenger_sql.GROUP_MODE_EMBARKED_SQL),
    (passenger.passenger_outcome_shares, passenger_sql.OUTCOME_SHARES_SQL),
    (passenger.passenger_age_histogram, passenger_sql.AGE_HISTOGRAM_SQL),
    (passenger.passenger_fare_box_stats, passenger_sql.FARE_BOX_STATS_SQL),
    (house.house_price_terciles, house_sql.PRICE_TERCILES_SQL),
    (house.house_box_stats, house_sql.BOX_STATS_SQL),
    (house.house_long_form, house_sql.LONG_FORM_SQL),
    (house.house_slope_by_quality, house_sql.SLOPE_BY_QUALITY_SQL),
    (house.house_price_correlation_rank, house_sql.PRICE_CORRELATION_RANK_SQL),
    (house.house_fill_mode, house_sql.FILL_MODE_SQL),
    (house.house_low_variance_columns, house_sql.LOW_VARIANCE_COLUMNS_SQL),
    (passenger.passenger_derived_features, passenger_sql.DERIVED_FEATURES_SQL),
    (house.house_derived_features, house_sql.DERIVED_FEATURES_SQL),
    (house.house_localize_errors, house_sql.LOCALIZE_ERRORS_SQL),
    (house.house_winsorize_effect, house_sql.WINSORIZE_EFFECT_SQL),
    (house.house_boxcox_profile, house_sql.BOXCOX_PROFILE_SQL),
    (house.house_price_change, house_sql.PRICE_CHANGE_SQL),
    (house.house_duplicate_sales, house_sql.DUPLICATE_SALES_SQL),
    (passenger.passenger_fare_by_port, passenger_sql.FARE_BY_PORT_SQL),
    (passenger.passenger_duplicate_entries, passenger_sql.DUPLICATE_ENTRIES_SQL),
    (passenger.passenger_missing_patterns, passenger_sql.MISSING_PATTERNS_SQL),
    (house.house_top_districts_cleaned, house_sql.TOP_DISTRICTS_CLEANED_SQL),
    (house.house_model_table, house_sql.MODEL_TABLE_SQL),
]


@pytest.mark.parametrize("base_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, base_dir, query, sql):
    actual = to_pandas(query(spark, base_dir))
    expected = duck(base_dir).execute(sql).df()
    assert_same_rows(actual, expected)
