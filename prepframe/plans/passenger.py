"""Jobs over ``passenger_list``: loading, leakage checks, fills, k-NN, tests and survival tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepframe.context import write_table
from prepframe.functions.columns import blank_to_null, finite_double, parse_decimal_comma, parse_number
from prepframe.operators import aggregate, association, charts, features, hypothesis, impute, profile
from prepframe.operators.chained import chained_impute
from prepframe.operators.duplicates import repeated_rows
from prepframe.operators.knn import knn_impute, knn_sweep
from prepframe.operators.ranks import group_quantiles
from prepframe.operators.regression import logistic_odds
from prepframe.sources.passengers import PASSENGER_RAW_SCHEMA, clean_passengers, read_passengers
from prepframe.sources.tables import read_delimited

KEY = "row_id"
KNN_NUMERIC = ["pclass", "sibsp", "parch", "fare"]
KNN_NOMINAL = ["sex", "embarked"]

# Readable labels of the ticket classes and outcomes.
CLASS_LABELS = {1: "Primera", 2: "Segunda", 3: "Tercera"}
OUTCOME_LABELS = {0: "No", 1: "Sí"}

# Right-closed age bands: (lower, upper, label).
AGE_BANDS = [(0, 12, "Niño"), (12, 18, "Adolescente"), (18, 35, "Joven"), (35, 60, "Adulto"), (60, 100, "Anciano")]


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_passengers(spark, base_dir)


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_passengers(raw(spark, base_dir))


def passenger_load_clean(spark, base_dir):
    """Typed passenger table, written to the shared folder so later jobs read it, not the raw text."""
    return write_table(clean(spark, base_dir), "passengers-clean")


def passenger_relabel(spark, base_dir):
    df = raw(spark, base_dir)
    cls = F.create_map(*[x for k, v in CLASS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    out = F.create_map(*[x for k, v in OUTCOME_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return df.select(KEY, F.try_element_at(cls, F.col("pclass")).alias("class_label"),
                     F.try_element_at(out, F.col("survived")).alias("outcome_label"))


def passenger_missing_report(spark, base_dir):
    return profile.missing_report(raw(spark, base_dir), only_missing=False, blank_text=True)


def passenger_numeric_summary(spark, base_dir):
    df = clean(spark, base_dir)
    return profile.numeric_summary(df, ["age", "fare", "sibsp", "parch", "pclass"])


def passenger_crosstab_margins(spark, base_dir):
    return aggregate.crosstab_margins(raw(spark, base_dir), "pclass", "survived")


def passenger_survival_percent(spark, base_dir):
    cells = aggregate.crosstab(raw(spark, base_dir), "pclass", "survived")
    return aggregate.crosstab_percent(cells, "pclass").select("pclass", "survived", "n", "pct")


def passenger_outcome_shares(spark, base_dir):
    df = clean(spark, base_dir).where(F.col("sex").isNotNull() & F.col("pclass").isNotNull() & F.col("survived").isNotNull())
    return aggregate.outcome_shares(df, ["pclass", "sex"], "survived").select(
        "pclass", "sex", "survived", F.col("n").cast("bigint").alias("n"), "share")


def passenger_boat_leakage(spark, base_dir):
    df = raw(spark, base_dir).where(F.col("survived").isNotNull())
    flagged = df.select(blank_to_null("boat").isNotNull().cast("int").alias("has_boat"), "survived")
    counts = flagged.groupBy("has_boat", "survived").agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.createDataFrame([(0,), (1,)], "has_boat int").crossJoin(
        df.sparkSession.createDataFrame([(0,), (1,)], "survived int"))
    cells = grid.join(counts, ["has_boat", "survived"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return aggregate.crosstab_percent(cells, "survived", "pct_of_outcome")


def passenger_survival_rate(spark, base_dir):
    df = clean(spark, base_dir).where(F.col("sex").isNotNull() & F.col("survived").isNotNull())
    return df.groupBy("sex").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                 F.avg(F.col("survived").cast("double")).alias("rate"))


def passenger_family_survival(spark, base_dir):
    df = clean(spark, base_dir).withColumn("family_size", (F.col("sibsp") + F.col("parch") + 1).cast("int"))
    df = df.where(F.col("family_size").isNotNull() & F.col("survived").isNotNull())
    counts = df.groupBy("family_size", "survived").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("family_size")
    return counts.select("family_size", "survived", F.col("n").cast("bigint").alias("n"),
                         (F.sum(F.when(F.col("survived") == 1, F.col("n")).otherwise(0)).over(w) / F.sum("n").over(w)).alias("rate"))


def passenger_age_by_class(spark, base_dir):
    df = clean(spark, base_dir)
    counts = df.groupBy("pclass").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                      F.count("age").cast("bigint").alias("n_age"))
    med = group_quantiles(df, "age", [0.5], ["median_age"], by=["pclass"]).drop("n")
    return aggregate.null_safe_join(counts, med, ["pclass"]).select("pclass", "n_rows", "n_age", "median_age")


def passenger_fare_box_stats(spark, base_dir):
    df = clean(spark, base_dir).select("pclass", F.when(F.col("fare") > 0, F.log10("fare")).alias("v"))
    return charts.box_stats(df, "v", ["pclass"])


def passenger_age_histogram(spark, base_dir):
    return charts.fixed_width_histogram(clean(spark, base_dir), "age", 0.5)


def passenger_age_group_density(spark, base_dir):
    d = charts.group_density(clean(spark, base_dir), "age", ["pclass"], adjust=0.6)
    return d.select("pclass", "point", "x", "density", "q1", "median", "q3")


def passenger_derived_features(spark, base_dir):
    df = clean(spark, base_dir)
    return df.select(KEY, *derived_passenger_columns())


def derived_passenger_columns() -> list:
    """Log fare and age, family size, travelling alone, right-closed age band."""
    fam = (F.col("sibsp") + F.col("parch") + 1).cast("int")
    band = None
    for lo, hi, label in AGE_BANDS:
        cond = (F.col("age") > lo) & (F.col("age") <= hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return [features.safe_log(F.col("fare") + 1).alias("fare_log"), features.safe_log(F.col("age") + 1).alias("age_log"),
            fam.alias("family_size"), F.when(fam.isNotNull(), (fam == 1).cast("int")).alias("solo"), band.alias("age_band")]


def passenger_fill_fare_port(spark, base_dir):
    df = clean(spark, base_dir)
    filled = impute.fill_mode(impute.fill_median(df, ["fare"]), ["embarked"])
    return filled.select(KEY, "fare", "embarked")


def passenger_group_mode_embarked(spark, base_dir):
    df = clean(spark, base_dir)
    return impute.fill_group_mode(df, "embarked", ["pclass"]).select(KEY, "embarked")


def passenger_knn_impute_age(spark, base_dir):
    df = clean(spark, base_dir)
    out = knn_impute(df, KEY, "age", KNN_NUMERIC, KNN_NOMINAL, k=5, flag="age_imputed", order_feature="fare")
    return write_table(out.select(KEY, "age", "age_imputed"), "passengers-knn-age")


def passenger_knn_sweep(spark, base_dir):
    df = clean(spark, base_dir)
    return knn_sweep(df, KEY, "age", KNN_NUMERIC, KNN_NOMINAL, range(1, 11), order_feature="fare")


def passenger_chi_square(spark, base_dir):
    df = clean(spark, base_dir)
    a = association.chi_square(df.where(F.col("sex").isNotNull()), "sex", "survived", "sex_survived")
    b = association.chi_square(df, "pclass", "survived", "class_survived")
    return a.unionByName(b)


def passenger_age_normality(spark, base_dir):
    return hypothesis.shapiro_wilk(clean(spark, base_dir), "age", ["pclass"])


def chained_completion(df: DataFrame) -> DataFrame:
    """Age, fare, siblings, parents, class, sex and port by chained equations."""
    return chained_impute(df, KEY, ["age", "fare", "sibsp", "parch", "pclass"], ["sex", "embarked"], iterations=5, seed=123)


def passenger_chained_impute(spark, base_dir):
    return chained_completion(clean(spark, base_dir)).select(
        KEY, "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "age_imputed", "fare_imputed")


def passenger_compare_imputations(spark, base_dir):
    """Missing count, mean and maximum of age: original, median fill, k-NN (k = 10) and chained equations."""
    df = clean(spark, base_dir)
    versions = {
        "original": df,
        "median": impute.fill_median(df, ["age"]),
        "knn": knn_impute(df, KEY, "age", KNN_NUMERIC, KNN_NOMINAL, k=10, order_feature="fare"),
        "chained": chained_completion(df),
    }
    return impute.compare_summary(versions, "age")


def passenger_duplicate_entries(spark, base_dir):
    """Entries that repeat an earlier one in every column but the identifier."""
    found = repeated_rows(raw(spark, base_dir), KEY).where(F.col(KEY) > F.col("first"))
    return found.select(KEY, F.col("first").alias("first_row_id"))


def passenger_fare_by_port(spark, base_dir):
    """Median fare, entries and survival rate per port of embarkation and ticket class."""
    return clean(spark, base_dir).groupBy("embarked", "pclass").agg(
        F.count("*").alias("n"), F.median(finite_double("fare")).alias("median_fare"),
        F.avg((F.col("survived") == 1).cast("double")).alias("survival_rate"))


def passenger_missing_patterns(spark, base_dir):
    """Which columns are missing together, and how often, to choose between dropping and imputing."""
    return profile.missing_patterns(raw(spark, base_dir))


def passenger_fare_density(spark, base_dir):
    """Density of log10 fares for survivors and victims on one grid, so that the curves can be laid over each other."""
    paid = clean(spark, base_dir).where(F.col("survived").isNotNull() & (F.col("fare") > 0)).select("survived", F.log10("fare").alias("v"))
    found = charts.group_density(paid, "v", ["survived"], shared=True).where("bandwidth > 0")
    return found.select("survived", "point", F.pow(F.lit(10.0), F.col("x")).alias("fare"), "density")


def passenger_survival_odds(spark, base_dir):
    """How class, sex, age and family size each change the odds of surviving, the others held equal."""
    df = clean(spark, base_dir).withColumn("sex", F.lower("sex")).dropna(subset=["survived", "age", "sibsp", "parch"])
    return logistic_odds(df.where(F.col("pclass").isin(1, 2, 3) & F.col("sex").isin("male", "female")), F.col("survived") == 1, {
        "second_class": F.col("pclass") == 2, "third_class": F.col("pclass") == 3, "male": F.col("sex") == "male", "age": F.col("age"),
        "family_size": F.col("sibsp") + F.col("parch") + 1})


def load_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed passenger list from semicolon-separated text with decimal commas; all rows, columns and texts are kept.

    The typed table is written to the shared folder, and what comes back reads it.
    """
    text = read_delimited(spark, path, ";", PASSENGER_RAW_SCHEMA)
    return write_table(text.withColumns({"age": parse_number("age"), "fare": parse_decimal_comma("fare")}), "passengers-typed")


def imputation_recovery(df: DataFrame) -> DataFrame:
    """How close three ways of filling gaps come to the truth: (variable, method, n_hidden, error).

    ``df`` is a clean passenger table whose columns ``age_hidden``, ``fare_hidden`` and ``sex_hidden`` hold the values
    that were taken out of ``age``, ``fare`` and ``sex``.  The error is the mean absolute difference, for sex the
    share of wrong values.
    """
    hidden = ["age_hidden", "fare_hidden", "sex_hidden"]
    gaps = df.drop(*hidden)
    simple = impute.fill_mode(impute.fill_median(gaps, ["age", "fare"]), ["sex"])
    chained = chained_impute(gaps, KEY, ["age", "fare", "pclass", "sibsp", "parch"], ["sex"], iterations=5, seed=123)
    found = None
    for c, near in (("age", "fare"), ("fare", "age"), ("sex", "fare")):
        nominal = [x for x in KNN_NOMINAL if x != c]
        neighbours = knn_impute(gaps, KEY, c, ["pclass", "sibsp", "parch", near], nominal, k=10, order_feature=near)
        truth = df.where(F.col(f"{c}_hidden").isNotNull()).select(KEY, F.col(f"{c}_hidden").alias("truth"))
        for method, filled in (("simple", simple), ("neighbours", neighbours), ("chained", chained)):
            wrong = (F.col(c) != F.col("truth")).cast("double") if c == "sex" else F.abs(F.col(c) - F.col("truth"))
            own = truth.join(filled.select(KEY, c), KEY).agg(F.lit(c).alias("variable"), F.lit(method).alias("method"),
                                                             F.count("truth").alias("n_hidden"), F.avg(wrong).alias("error"))
            found = own if found is None else found.unionByName(own)
    return found
