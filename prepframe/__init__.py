"""prepframe: data preparation and exploratory statistics as Spark DataFrame operators.

Every operator is a plain function that takes a DataFrame (plus parameters) and
returns a DataFrame built from Spark's own relational operators, so Catalyst
prunes columns, pushes filters to the scan and plans the shuffles.

Sub-packages:

* ``sources``   -- readers for comma and semicolon text and typed Parquet tables.
* ``functions`` -- column expressions shared by the operators (finite values,
  lenient number parsing, normal and chi-square distribution helpers).
* ``operators`` -- the operators: cleaning, categories, aggregates, ranks and
  exact quantiles, profiling, imputation, outliers, features, rules,
  association, hypothesis tests, trends and chart tables.
* ``plans``     -- end-to-end jobs over the house-sales and passenger tables.
* ``streaming`` -- how the row-level operators apply to streaming DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
