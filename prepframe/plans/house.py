"""Jobs over ``house_sales``: profiling, fills, outliers, features, rules, tests and charts."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepframe.context import write_table
from prepframe.functions.columns import finite_double
from prepframe.operators import (aggregate, association, charts, features, hypothesis, impute, index, nearest,
                                 outliers, profile, rules, trends)
from prepframe.operators.duplicates import repeated_rows
from prepframe.operators.medcouple import medcouple
from prepframe.operators.ranks import group_quantiles, midranks
from prepframe.operators.schema import double_columns, numeric_columns, string_columns
from prepframe.sources.tables import read_csv, read_table

KEY = "id"

# Ordinal rating columns and the scale each one uses.
ORDINAL_SCALES = {
    "exter_qual": "quality", "exter_cond": "quality", "bsmt_qual": "quality", "bsmt_cond": "quality",
    "heating_qc": "quality", "kitchen_qual": "quality", "fireplace_qu": "quality", "garage_qual": "quality",
    "garage_cond": "quality", "bsmt_exposure": "exposure", "garage_finish": "garage_finish",
    "paved_drive": "paved",
}

# Text columns where null means the feature is absent.
ABSENT_TEXT = ["alley", "pool_qc", "fence", "misc_feature", "fireplace_qu", "garage_type", "garage_finish",
               "garage_qual", "garage_cond", "bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type_1",
               "bsmt_fin_type_2", "mas_vnr_type"]

MODE_FILL = ["electrical", "ms_zoning", "functional", "kitchen_qual", "exterior_1st", "exterior_2nd",
             "sale_type", "utilities"]

# Price and area columns treated for outliers.
AMOUNTS = ["sale_price", "lot_area", "lot_frontage", "gr_liv_area", "total_bsmt_sf", "garage_area", "mas_vnr_area"]

# The 16 key columns of the correlation matrices.
KEY_COLUMNS = ["sale_price", "gr_liv_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "lot_area",
               "lot_frontage", "garage_area", "garage_cars", "overall_qual", "overall_cond", "year_built",
               "year_remod_add", "full_bath", "tot_rms_abv_grd", "mas_vnr_area"]

SCALED = ["sale_price", "gr_liv_area", "lot_area", "total_bsmt_sf", "garage_area"]

LOG_COLUMNS = ["lot_area", "gr_liv_area", "lot_frontage", "mas_vnr_area", "total_bsmt_sf", "garage_area"]

# Consistency rules of a sale record.
RULES = [
    ("r1", "sale_price > 0"),
    ("r2", "lot_area > 0"),
    ("r3", "total_bsmt_sf >= 0"),
    ("r4", "gr_liv_area >= first_flr_sf"),
    ("r5", "year_built <= yr_sold"),
]

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_sales")


def _doubles(df: DataFrame) -> list[str]:
    return double_columns(df)


# ------------------------------------------------------------------ profiling

def house_table_overview(spark, base_dir):
    return profile.table_overview(houses(spark, base_dir))


def house_missing_report(spark, base_dir):
    return profile.missing_report(houses(spark, base_dir)).orderBy(F.desc("n_missing"), "column_name")


def house_drop_sparse_columns(spark, base_dir):
    rep = profile.missing_report(houses(spark, base_dir))
    return rep.where(F.col("pct_missing") > 40.0).select("column_name", "pct_missing")


def house_missing_policy(spark, base_dir):
    return profile.missing_policy(houses(spark, base_dir))


def house_describe_numeric(spark, base_dir):
    df = houses(spark, base_dir)
    return profile.describe_numeric(df, numeric_columns(df, exclude=[KEY, "ms_subclass"]))


def house_profile(spark, base_dir):
    return profile.profile(houses(spark, base_dir))


def house_column_shapes(spark, base_dir):
    """A small histogram of every number and the commonest levels of every text; dwelling codes count as levels."""
    df = houses(spark, base_dir)
    return profile.column_shapes(df, numeric_columns(df, exclude=[KEY, "ms_subclass"]), [*string_columns(df), "ms_subclass"])


def house_dominant_share(spark, base_dir):
    df = houses(spark, base_dir)
    return aggregate.dominant_share(df, [c for c in df.columns if c != KEY])


def house_distinct_counts(spark, base_dir):
    df = houses(spark, base_dir)
    return aggregate.distinct_counts(df, df.columns)


def house_top_levels(spark, base_dir):
    df = houses(spark, base_dir)
    return aggregate.top_levels(df, string_columns(df), 15).withColumn("rank", F.col("rank").cast("int"))


def house_quality_frequency(spark, base_dir):
    return aggregate.frequency_table(houses(spark, base_dir), "overall_qual")


def house_long_form(spark, base_dir):
    df = houses(spark, base_dir)
    return charts.long_form(df, [KEY], _doubles(df))


# ------------------------------------------------------------------ group summaries

def _group_median(df: DataFrame, col: str, by: list[str], name: str) -> DataFrame:
    """Rows and exact median of ``col`` per group; groups without a value keep a null median."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    med = group_quantiles(df, col, [0.5], [name], by=by).drop("n")
    return aggregate.null_safe_join(counts, med, by)


def house_price_by_neighborhood(spark, base_dir):
    df = houses(spark, base_dir)
    price = finite_double("sale_price")
    stats = df.groupBy("neighborhood").agg(F.count(price).cast("bigint").alias("n"), F.min(price).alias("min"),
                                           F.avg(price).alias("mean"), F.max(price).alias("max"),
                                           F.stddev_samp(price).alias("sd"))
    q = group_quantiles(df, "sale_price", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["neighborhood"]).drop("n")
    out = aggregate.null_safe_join(stats, q, ["neighborhood"])
    return out.select("neighborhood", "n", "min", "q1", "median", "mean", "q3", "max", "sd")


def house_price_by_month(spark, base_dir):
    df = houses(spark, base_dir)
    out = _group_median(df, "sale_price", ["mo_sold"], "median_price")
    month = F.when(F.col("mo_sold").between(1, 12), F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.col("mo_sold")))
    return out.select("mo_sold", month.alias("month"), F.col("n").cast("bigint").alias("n"), "median_price")


def house_top_neighborhoods(spark, base_dir):
    df = houses(spark, base_dir).where(F.col("neighborhood").isNotNull())
    out = _group_median(df, "sale_price", ["neighborhood"], "median_price").where(F.col("median_price").isNotNull())
    order = Window.orderBy(F.desc("median_price"), "neighborhood")
    top = out.orderBy(F.desc("median_price"), "neighborhood").limit(10)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "neighborhood", "median_price",
                      F.col("n").cast("bigint").alias("n"))


def house_neighborhood_order(spark, base_dir):
    df = houses(spark, base_dir).where(F.col("neighborhood").isNotNull())
    out = _group_median(df, "sale_price", ["neighborhood"], "median_price")
    order = Window.orderBy(F.asc_nulls_last("median_price"), "neighborhood")
    return out.select("neighborhood", "median_price", F.row_number().over(order).cast("int").alias("position"))


def house_sales_by_district_year(spark, base_dir):
    return houses(spark, base_dir).groupBy("neighborhood", "yr_sold").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def house_price_by_flag(spark, base_dir):
    df = houses(spark, base_dir)
    flags = {"has_garage": F.col("garage_area") > 0, "has_pool": F.col("pool_area") > 0,
             "has_fireplace": F.col("fireplaces") > 0, "has_basement": F.col("total_bsmt_sf") > 0}
    stacked = df.select("sale_price", F.inline(F.array(*[
        F.struct(F.lit(name).alias("flag"), features.flag(pred).alias("flag_value")) for name, pred in flags.items()])))
    out = _group_median(stacked, "sale_price", ["flag", "flag_value"], "median_price")
    return out.select("flag", F.col("flag_value").alias("value"), F.col("n").cast("bigint").alias("n"), "median_price")


# ------------------------------------------------------------------ fills and encodings

def house_fill_absent(spark, base_dir):
    df = houses(spark, base_dir)
    filled = impute.fill_constant(df, {c: "None" for c in ABSENT_TEXT}, blank_text=True)
    filled = impute.fill_constant(filled, {"mas_vnr_area": 0.0, "garage_yr_blt": 0})
    return filled.select(KEY, *ABSENT_TEXT, "mas_vnr_area", "garage_yr_blt")


def house_frontage_group_median(spark, base_dir):
    df = houses(spark, base_dir).select(KEY, "neighborhood", "lot_frontage")
    filled = impute.fill_group_median(df.withColumn("imputed", F.col("lot_frontage").isNull()),
                                      "lot_frontage", ["neighborhood"])
    return filled.select(KEY, F.col("lot_frontage").cast("double").alias("lot_frontage"), "imputed")


def house_fill_mode(spark, base_dir):
    df = houses(spark, base_dir)
    return impute.fill_mode(df.select(KEY, *MODE_FILL), MODE_FILL)


def level_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "level_orders")


def ordinal_codes(df: DataFrame, levels: DataFrame, scales: dict[str, str]) -> DataFrame:
    """Replace each ordinal column by its level position; null takes the scale's None level if it has one.

    The level table is tiny (a few dozen rows), so it is turned into a map
    literal per scale with one aggregate and broadcast onto the rows.
    """
    maps = levels.groupBy("scale").agg(F.map_from_entries(F.collect_list(F.struct("level", "position"))).alias("m"))
    wide = maps.agg(*[F.first(F.when(F.col("scale") == s, F.col("m")), ignorenulls=True).alias(f"_m_{s}")
                      for s in set(scales.values())])
    j = df.crossJoin(F.broadcast(wide))
    exprs = {}
    for c, s in scales.items():
        m = F.col(f"_m_{s}")
        exprs[c] = F.when(F.col(c).isNull(), F.try_element_at(m, F.lit("None"))).otherwise(
            F.try_element_at(m, F.col(c))).cast("int")
    return j.withColumns(exprs).drop(*[f"_m_{s}" for s in set(scales.values())])


def house_ordinal_codes(spark, base_dir):
    df = houses(spark, base_dir).select(KEY, *ORDINAL_SCALES)
    return ordinal_codes(df, level_positions(spark, base_dir), ORDINAL_SCALES)


def house_comparable_sales(spark, base_dir):
    """For each sale of the latest year, the five most similar earlier sales of its neighborhood, to appraise it by.

    Similarity covers every column but the identifier and the price; quality ratings count as numbers.
    """
    df = houses(spark, base_dir)
    ratings = [c for c in string_columns(df) if c.endswith(("_qual", "_cond", "_qc", "_qu"))]
    levels = [c for c in string_columns(df) if c not in ratings]
    df = ordinal_codes(df, level_positions(spark, base_dir), dict.fromkeys(ratings, "quality"))
    df = df.withColumn("_district", F.col("neighborhood")).fillna("None", levels)
    numeric = numeric_columns(df, exclude=[KEY, "sale_price", "ms_subclass"])
    df = write_table(aggregate.stats_join(df, df.agg(F.max("yr_sold").alias("_latest"))), "comparable-sales")
    latest = df.where(F.col("yr_sold") == F.col("_latest")).withColumn("sale_price", F.lit(None).cast("double"))
    earlier = df.where((F.col("yr_sold") < F.col("_latest")) & (F.col("sale_price") > 0))
    near = nearest.nearest_rows(latest, earlier, KEY, nearest.spans(df, numeric), [*levels, "ms_subclass"], ["sale_price"], k=5, by="_district")
    return near.select(KEY, "rank", F.col("near_key").alias("comp_id"), "distance", F.col("near_value").alias("comp_price"))


def house_price_index(spark, base_dir):
    """Prices per year of sale for houses alike in size, quality, age and neighborhood; the earliest year is 100."""
    df = houses(spark, base_dir)
    log = lambda c: F.when(F.col(c) > 0, F.ln(c))
    controls = {"size": log("gr_liv_area"), "quality": F.col("overall_qual"), "age": F.col("yr_sold") - F.col("year_built")}
    return index.period_index(df, log("sale_price"), "yr_sold", "neighborhood", controls).withColumnRenamed("index", "price_index")


def house_one_hot(spark, base_dir):
    df = houses(spark, base_dir)
    sources = ["bldg_type", "sale_condition"]
    levels = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("level"))
                                          for c in sources]))).where(F.col("level").isNotNull()).distinct()
    base = levels.groupBy("source_column").agg(F.min("level").alias("_base"))
    kept = levels.join(base, "source_column").where(F.col("level") != F.col("_base")).drop("_base")
    rows = df.select(KEY, F.inline(F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("_v"))
                                             for c in sources])))
    j = rows.join(F.broadcast(kept), "source_column")
    return j.select(KEY, "source_column", F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("dummy_name"),
                    F.when(F.col("_v").isNotNull(), (F.col("_v") == F.col("level")).cast("int")).alias("value"))


def house_price_terciles(spark, base_dir):
    df = houses(spark, base_dir)
    b = group_quantiles(df, "sale_price", [0.0, 0.33, 0.66, 1.0], ["b0", "b1", "b2", "b3"]).drop("n")
    j = aggregate.stats_join(df.select(KEY, finite_double("sale_price").alias("x")), b)
    x = F.col("x")
    band = (F.when(x.isNull(), F.lit(None).cast("string")).when((x >= F.col("b0")) & (x <= F.col("b1")), "Bajo")
            .when((x > F.col("b1")) & (x <= F.col("b2")), "Medio").when((x > F.col("b2")) & (x <= F.col("b3")), "Alto"))
    return j.select(KEY, band.alias("price_range"))


# ------------------------------------------------------------------ outliers

def house_tukey_fences(spark, base_dir):
    df = houses(spark, base_dir)
    return outliers.tukey_fences(df, _doubles(df))


def house_medcouple(spark, base_dir):
    df = houses(spark, base_dir)
    cols = _doubles(df)
    mc = medcouple(df, cols)
    return outliers.names_table(df, cols).join(mc, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "medcouple")


def house_outlier_report(spark, base_dir):
    df = houses(spark, base_dir)
    return outliers.outlier_report(df, _doubles(df))


def house_adjusted_fences(spark, base_dir):
    df = houses(spark, base_dir)
    return outliers.adjusted_fences(df, _doubles(df))


def house_compare_fences(spark, base_dir):
    df = houses(spark, base_dir)
    return outliers.compare_fences(df, _doubles(df))


def house_approx_fences(spark, base_dir):
    df = houses(spark, base_dir)
    return outliers.approx_fences(df, _doubles(df))


def house_outlier_labels(spark, base_dir):
    return outliers.label_by_method(houses(spark, base_dir), "sale_price", KEY)


def house_bivariate_labels(spark, base_dir):
    return outliers.label_bivariate(houses(spark, base_dir), "gr_liv_area", "sale_price", KEY)


def house_list_price_outliers(spark, base_dir):
    df = houses(spark, base_dir)
    return outliers.list_outliers(df, "sale_price", ["neighborhood", "overall_qual", "gr_liv_area", "year_built"], KEY)


def house_winsorize(spark, base_dir):
    df = houses(spark, base_dir).select(KEY, *AMOUNTS)
    return write_table(outliers.winsorize(df, AMOUNTS).select(KEY, *AMOUNTS), "houses-capped")


def house_winsorize_effect(spark, base_dir):
    return outliers.winsorize_effect(houses(spark, base_dir), AMOUNTS)


def house_outliers_to_null(spark, base_dir):
    cols = AMOUNTS[:-1]
    df = houses(spark, base_dir).select(KEY, *cols)
    return outliers.outliers_to_null(df, cols).select(KEY, *cols)


# ------------------------------------------------------------------ features

def house_log_features(spark, base_dir):
    df = houses(spark, base_dir)
    out = features.log_features(df, LOG_COLUMNS).withColumn("log_sale_price", features.safe_log(F.col("sale_price")))
    return out.select(KEY, *[c + "_log" for c in LOG_COLUMNS], "log_sale_price")


def derived_house_features() -> list[dict]:
    """Derived columns of a sale, as dependency layers of expressions."""
    c = F.col
    total_sf = c("total_bsmt_sf") + c("first_flr_sf") + c("second_flr_sf")
    return [{
        "house_age": (c("yr_sold") - c("year_built")).cast("int"),
        "remod_age": (c("yr_sold") - c("year_remod_add")).cast("int"),
        "total_sf": total_sf.cast("double"),
        "total_baths": (c("full_bath") + 0.5 * c("half_bath") + c("bsmt_full_bath") + 0.5 * c("bsmt_half_bath")).cast("double"),
        "total_porch_sf": (c("open_porch_sf") + c("enclosed_porch") + c("three_ssn_porch") + c("screen_porch")).cast("double"),
        "qual_sf": (c("overall_qual") * total_sf).cast("double"),
        "qual_gr_liv": (c("overall_qual") * c("gr_liv_area")).cast("double"),
        "overall_score": (c("overall_qual") * c("overall_cond")).cast("int"),
        "has_pool": features.flag(c("pool_area") > 0),
        "has_garage": features.flag(c("garage_area") > 0),
        "has_fireplace": features.flag(c("fireplaces") > 0),
        "has_basement": features.flag(c("total_bsmt_sf") > 0),
        "remodeled": features.flag(c("year_remod_add") > c("year_built")),
    }]


DERIVED = ["house_age", "remod_age", "total_sf", "total_baths", "total_porch_sf", "qual_sf", "qual_gr_liv",
           "overall_score", "has_pool", "has_garage", "has_fireplace", "has_basement", "remodeled"]


def house_derived_features(spark, base_dir):
    return features.derive(houses(spark, base_dir), derived_house_features()).select(KEY, *DERIVED)


def house_boxcox_profile(spark, base_dir):
    return features.boxcox_profile(houses(spark, base_dir), "sale_price")


def house_boxcox_price(spark, base_dir):
    df = houses(spark, base_dir)
    best = features.boxcox_profile(df, "sale_price").where("best").select(F.col("lambda").alias("lambda"))
    j = aggregate.stats_join(df.select(KEY, "sale_price"), best)
    return features.boxcox(j, "sale_price", "price_bc", F.col("lambda")).select(KEY, "lambda", "price_bc")


def house_zscores(spark, base_dir):
    df = houses(spark, base_dir).select(KEY, *SCALED)
    return features.zscores(df, SCALED).select(KEY, *[c + "_z" for c in SCALED])


def house_minmax(spark, base_dir):
    df = houses(spark, base_dir).select(KEY, *SCALED)
    return features.minmax(df, SCALED).select(KEY, *[c + "_mm" for c in SCALED])


def house_low_variance_columns(spark, base_dir):
    df = houses(spark, base_dir)
    return features.low_variance_columns(df, numeric_columns(df, exclude=[KEY]))


def house_transform_effect(spark, base_dir):
    return features.transform_effect(houses(spark, base_dir),
                                     ["sale_price", "lot_area", "gr_liv_area", "lot_frontage", "total_bsmt_sf"])


# ------------------------------------------------------------------ rules

def house_rule_check(spark, base_dir):
    return rules.check_rules(houses(spark, base_dir), RULES, KEY)


def house_violation_summary(spark, base_dir):
    return rules.violation_summary(houses(spark, base_dir), RULES)


def house_rows_by_violations(spark, base_dir):
    return rules.rows_by_violations(rules.check_rules(houses(spark, base_dir), RULES, KEY))


def house_localize_errors(spark, base_dir):
    return rules.localize_errors(houses(spark, base_dir), RULES, KEY)


# ------------------------------------------------------------------ association and tests

def house_pearson_matrix(spark, base_dir):
    return association.pearson_matrix(houses(spark, base_dir), KEY_COLUMNS)


def house_spearman_matrix(spark, base_dir):
    return association.spearman_matrix(houses(spark, base_dir), KEY_COLUMNS, KEY)


def house_price_correlation_rank(spark, base_dir):
    df = houses(spark, base_dir)
    return association.rank_correlations(df, "sale_price", numeric_columns(df, exclude=[KEY, "ms_subclass", "sale_price"]))


def house_price_midranks(spark, base_dir):
    df = houses(spark, base_dir)
    return midranks(df.select(KEY, "sale_price"), "sale_price", KEY)


def house_kruskal_wallis(spark, base_dir):
    return hypothesis.kruskal_wallis(houses(spark, base_dir), "sale_price", "neighborhood")


def house_shapiro_wilk(spark, base_dir):
    df = houses(spark, base_dir)
    stacked = df.select(F.inline(F.array(
        F.struct(F.lit("price").alias("variable"), finite_double("sale_price").alias("v")),
        F.struct(F.lit("log_price").alias("variable"), features.safe_log(F.col("sale_price")).alias("v")))))
    return hypothesis.shapiro_wilk(stacked, "v", ["variable"])


def house_lilliefors(spark, base_dir):
    return hypothesis.lilliefors(houses(spark, base_dir), "sale_price")


# ------------------------------------------------------------------ trends and charts

def house_linear_trend(spark, base_dir):
    return trends.linear_trend(houses(spark, base_dir), "gr_liv_area", "sale_price")


def house_slope_by_quality(spark, base_dir):
    fits = trends.fit_lines(houses(spark, base_dir), "gr_liv_area", "sale_price", ["overall_qual"])
    return fits.where(F.col("n") >= 2).select("overall_qual", F.col("n").cast("bigint").alias("n"), "slope",
                                              "intercept", "r2")


def house_trend_without_outliers(spark, base_dir):
    df = houses(spark, base_dir)
    _, st = outliers.fence_stats(df, ["gr_liv_area"])
    upper = st.select(F.col("adj_upper").alias("upper"))
    j = aggregate.stats_join(df.select(finite_double("gr_liv_area").alias("x"), finite_double("sale_price").alias("y")), upper)
    excluded = j.agg(F.count_if(F.col("x") > F.col("upper")).cast("bigint").alias("n_excluded"))
    kept = j.where(F.col("x") <= F.col("upper"))
    fit = trends.fit_lines(kept, "x", "y")
    return upper.crossJoin(excluded).crossJoin(fit.select(F.col("n").cast("bigint").alias("n"), "slope", "intercept", "r2"))


def house_loess_trend(spark, base_dir):
    return trends.loess_trend(houses(spark, base_dir), "gr_liv_area", "sale_price", ["overall_qual"])


def house_price_histogram(spark, base_dir):
    return charts.histogram(houses(spark, base_dir), "sale_price", 30)


def house_price_density(spark, base_dir):
    d = charts.group_density(houses(spark, base_dir), "sale_price")
    return d.select("point", "x", "density", "bandwidth")


def house_box_stats(spark, base_dir):
    return charts.box_stats(houses(spark, base_dir), "sale_price", ["overall_qual"])


def house_qq_normal(spark, base_dir):
    pts = charts.qq_points(houses(spark, base_dir), "sale_price", KEY)
    return pts.select(KEY, "sample", F.col("z").alias("theoretical"), "line")


def house_qq_envelope(spark, base_dir):
    pts = charts.qq_envelope(charts.qq_points(houses(spark, base_dir), "sale_price", KEY))
    return pts.select(KEY, "sample", "z", "line", "lower", "upper", "outside")


def house_labelled_points(spark, base_dir):
    return charts.labelled_points(houses(spark, base_dir), "gr_liv_area", "sale_price", KEY, "neighborhood")


def house_sample_rows(spark, base_dir, seed: int = 0):
    df = houses(spark, base_dir).select(KEY, "sale_price", "gr_liv_area", "neighborhood")
    return charts.sample_rows(df, KEY, 500, seed)


def house_duplicate_sales(spark, base_dir):
    """Sales keyed in more than once, with the earliest of each group marked to keep."""
    found = repeated_rows(houses(spark, base_dir), KEY)
    return found.select(KEY, F.col("first").alias("kept_id"), F.col("n").alias("n_sales"), (F.col(KEY) == F.col("first")).alias("keep"))


def house_price_change(spark, base_dir):
    """Median price per district and year, with the change in percent on the calendar year before."""
    by = ["neighborhood", "yr_sold"]
    sales = houses(spark, base_dir).select(*by, finite_double("sale_price").alias("price")).dropna()
    prices = sales.groupBy(*by).agg(F.count("*").alias("n"), F.median("price").alias("median_price"))
    before = F.lag(F.struct("yr_sold", "median_price")).over(Window.partitionBy("neighborhood").orderBy("yr_sold"))
    known = F.when(F.col("before.yr_sold") == F.col("yr_sold") - 1, F.col("before.median_price"))
    return prices.withColumn("before", before).select(
        *by, "n", "median_price", (100 * (F.try_divide(F.col("median_price"), known) - 1)).alias("change_pct"))


def house_age_trend_band(spark, base_dir):
    """Smooth trend of the price against the age of the house at sale, with its confidence band."""
    df = houses(spark, base_dir).withColumn("age", F.col("yr_sold") - F.col("year_built"))
    return trends.banded_trend(df, "age", "sale_price")


def house_top_districts_cleaned(spark, base_dir):
    """The ten districts with the highest median price once frontage is filled and lot area clamped."""
    df = houses(spark, base_dir).select("neighborhood", *[finite_double(c).alias(c) for c in ("sale_price", "lot_frontage", "lot_area")])
    df = outliers.winsorize(impute.fill_group_median(df, "lot_frontage", ["neighborhood"]), ["lot_area"]).where(F.col("neighborhood").isNotNull())
    prices = group_quantiles(df, "sale_price", [0.5], ["median_price"], by=["neighborhood"]).drop("n")
    best = prices.orderBy(F.desc("median_price"), "neighborhood").limit(10)
    means = df.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"), F.avg("lot_frontage").alias("mean_frontage"),
                                           F.avg("lot_area").alias("mean_lot_area"))
    rank = F.row_number().over(Window.orderBy(F.desc("median_price"), "neighborhood"))  # of ten rows
    return best.withColumn("rank", rank).join(means, "neighborhood").select(
        "rank", "neighborhood", "median_price", "n", "mean_frontage", "mean_lot_area")


def house_model_table(spark, base_dir):
    """One numeric row per sale for a price model; the written table keeps the level lists of its dummies.

    ``dummies`` has a 0 or 1 for every level but the first of each nominal column.  The column's metadata names the levels.
    """
    amounts = ["lot_frontage", "lot_area", "gr_liv_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "yr_sold", "year_built", "overall_qual"]
    nominal, ratings = ["neighborhood", "bldg_type", "sale_condition"], ["exter_qual", "kitchen_qual"]
    df = houses(spark, base_dir).select(KEY, "sale_price", *[finite_double(c).alias(c) for c in amounts], *nominal, *ratings)
    medians = write_table(impute.column_medians(df, amounts).select(*[F.col(c).alias(f"_med_{c}") for c in amounts]), "house-medians")
    df = aggregate.stats_join(impute.fill_group_median(df, "lot_frontage", ["neighborhood"]), medians)
    df = df.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in amounts})
    df = df.withColumns({"house_age": F.col("yr_sold") - F.col("year_built"),
                         "total_sf": F.col("total_bsmt_sf") + F.col("first_flr_sf") + F.col("second_flr_sf")})
    scaled = ["lot_frontage", "lot_area", "gr_liv_area", "total_bsmt_sf", "total_sf", "house_age"]
    df = features.with_dummies(features.zscores(df, scaled), nominal)
    order = {r["level"]: r["position"] for r in read_table(spark, base_dir, "level_orders").where("scale = 'quality'").collect()}
    codes = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    return write_table(df.select(
        KEY, *[F.when(F.col(c).isNotNull(), F.coalesce(F.col(f"{c}_z"), F.lit(0.0))).alias(f"{c}_z") for c in scaled], "overall_qual",
        *[F.try_element_at(codes, F.coalesce(c, F.lit("None"))).cast("int").alias(c) for c in ratings],
        "dummies", features.safe_log(F.col("sale_price")).alias("log_price")), "house-model-table")


def house_price_model(spark, base_dir):
    """Prices of the latest year's sales as a model of the earlier years predicts them.

    Log prices are regressed on sizes, ratings, ages and districts.  Missing numbers take the earlier years' mean, and
    no prediction goes far beyond the earlier prices.  Without earlier prices there are no rows.
    """
    sizes = ["gr_liv_area", "lot_area", "total_bsmt_sf", "garage_area", "first_flr_sf", "lot_frontage"]
    counts = ["overall_qual", "overall_cond", "year_built", "year_remod_add", "full_bath", "half_bath", "garage_cars", "fireplaces", "tot_rms_abv_grd"]
    nominal = ["neighborhood", "bldg_type", "kitchen_qual", "exter_qual"]
    sizes_logged = [features.safe_log(F.greatest(finite_double(c), F.lit(0.0)) + 1).alias(c) for c in sizes]
    df = houses(spark, base_dir).select(KEY, "sale_price", "yr_sold", *sizes_logged, *[finite_double(c).alias(c) for c in counts],
                                        *[F.concat(F.lit("level "), F.coalesce(c, F.lit(""))).alias(c) for c in nominal],
                                        features.safe_log(F.col("sale_price")).alias("label"))
    latest = df.agg(F.max("yr_sold")).first()[0]
    earlier = df.where((F.col("yr_sold") < latest) & F.col("label").isNotNull())
    known = earlier.agg(F.min("label").alias("low"), F.max("label").alias("high"), *[F.avg(c).alias(c) for c in sizes + counts]).first()
    if known["low"] is None:
        return df.select(KEY, "sale_price", F.col("label").alias("predicted_price")).limit(0)
    means = {c: known[c] or 0.0 for c in sizes + counts}
    codes = [f"{c}_code" for c in nominal]
    model = Pipeline(stages=[
        StringIndexer(inputCols=nominal, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_dummies" for c in nominal], handleInvalid="keep"),
        VectorAssembler(inputCols=[*sizes, *counts, *[f"{c}_dummies" for c in nominal]], outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-4)]).fit(earlier.fillna(means))
    expected = F.least(F.greatest(F.col("prediction"), F.lit(known["low"] - 1)), F.lit(known["high"] + 1))
    # In cents, so that the order in which tasks add up their sums doesn't show.
    return model.transform(df.where(F.col("yr_sold") == latest).fillna(means)).select(
        KEY, "sale_price", F.greatest(F.round(F.exp(expected), 2), F.lit(0.01)).alias("predicted_price"))


def load_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load sales from comma-separated text once each, set aside those that break a rule, and report per year.

    Sales that are equal in all columns but the identifier are one; the lowest identifier stays.  What stays is written to
    the shared folder, the loaded and the rejected sales (with the rules they break) in folders of their own.
    """
    delivered = read_csv(spark, path, schema)
    others = [c for c in delivered.columns if c != KEY]
    single = delivered.groupBy(*others).agg(F.min(KEY).alias(KEY), F.count(F.lit(1)).alias("n_delivered"))
    doubles = set(double_columns(delivered))

    def broken(rule: str):
        unknown = [F.isnan(c) for c in rules.rule_columns(delivered, rule) if c in doubles]
        return reduce(lambda a, b: a & ~b, unknown, ~F.expr(rule))

    found = F.array_compact(F.array(*[F.when(broken(rule), F.lit(name)) for name, rule in RULES]))
    kept = single.select(*delivered.columns, "n_delivered", found.alias("broken_rules"))
    kept = write_table(kept.withColumn("outcome", F.when(F.size("broken_rules") > 0, "rejected").otherwise("loaded")), "sales-delivered", by=["outcome"])
    return kept.groupBy("yr_sold").agg(
        F.sum("n_delivered").alias("n_read"), F.sum(F.col("n_delivered") - 1).alias("n_repeated"),
        F.count_if(F.col("outcome") == "rejected").alias("n_rejected"), F.count_if(F.col("outcome") == "loaded").alias("n_loaded"))
