"""Reference SQL (DuckDB dialect) for passenger queries whose result plain SQL states."""

CROSSTAB_MARGINS_SQL = """
WITH k AS (SELECT pclass, survived FROM passenger_list WHERE pclass IS NOT NULL AND survived IS NOT NULL),
grid AS (SELECT a.pclass, b.survived FROM (SELECT DISTINCT pclass FROM k) a, (SELECT DISTINCT survived FROM k) b),
cells AS (SELECT g.pclass, g.survived, count(k.pclass) AS n FROM grid g
          LEFT JOIN k ON k.pclass = g.pclass AND k.survived = g.survived GROUP BY g.pclass, g.survived)
SELECT coalesce(pclass::VARCHAR, 'Total') AS class, coalesce(survived::VARCHAR, 'Total') AS outcome, sum(n)::BIGINT AS n
FROM cells GROUP BY CUBE (pclass, survived)
"""

SURVIVAL_RATE_SQL = """
WITH c AS (SELECT nullif(trim(sex, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '') AS sex, survived
           FROM passenger_list)
SELECT sex, count(*)::BIGINT AS n, avg(survived::DOUBLE) AS rate FROM c
WHERE sex IS NOT NULL AND survived IS NOT NULL GROUP BY sex
"""

RELABEL_SQL = """
SELECT row_id, CASE pclass WHEN 1 THEN 'Primera' WHEN 2 THEN 'Segunda' WHEN 3 THEN 'Tercera' END AS class_label,
       CASE survived WHEN 0 THEN 'No' WHEN 1 THEN 'Sí' END AS outcome_label
FROM passenger_list
"""

FAMILY_SURVIVAL_SQL = """
WITH f AS (SELECT (sibsp + parch + 1)::INT AS family_size, survived FROM passenger_list),
c AS (SELECT family_size, survived, count(*) AS n FROM f
      WHERE family_size IS NOT NULL AND survived IS NOT NULL GROUP BY family_size, survived)
SELECT family_size, survived, n::BIGINT AS n,
       sum(CASE WHEN survived = 1 THEN n ELSE 0 END) OVER (PARTITION BY family_size) / sum(n) OVER (PARTITION BY family_size) AS rate
FROM c
"""

SURVIVAL_PERCENT_SQL = """
WITH k AS (SELECT pclass, survived FROM passenger_list WHERE pclass IS NOT NULL AND survived IS NOT NULL),
grid AS (SELECT a.pclass, b.survived FROM (SELECT DISTINCT pclass FROM k) a, (SELECT DISTINCT survived FROM k) b),
c AS (SELECT g.pclass, g.survived, count(k.pclass) AS n FROM grid g
      LEFT JOIN k ON k.pclass = g.pclass AND k.survived = g.survived GROUP BY g.pclass, g.survived)
SELECT pclass, survived, n::BIGINT AS n, (100.0 * n / sum(n) OVER (PARTITION BY pclass))::DOUBLE AS pct FROM c
"""

BOAT_LEAKAGE_SQL = """
WITH k AS (SELECT CASE WHEN boat IS NOT NULL AND trim(boat) <> '' THEN 1 ELSE 0 END AS has_boat, survived
           FROM passenger_list WHERE survived IS NOT NULL),
grid AS (SELECT h.has_boat, s.survived FROM (VALUES (0), (1)) h(has_boat), (VALUES (0), (1)) s(survived)),
c AS (SELECT g.has_boat, g.survived, count(k.survived) AS n FROM grid g
      LEFT JOIN k ON k.has_boat = g.has_boat AND k.survived = g.survived GROUP BY g.has_boat, g.survived)
SELECT has_boat::INT AS has_boat, survived::INT AS survived, n::BIGINT AS n,
       CASE WHEN sum(n) OVER (PARTITION BY survived) > 0
            THEN 100.0 * n / sum(n) OVER (PARTITION BY survived) END::DOUBLE AS pct_of_outcome
FROM c
"""

AGE_BY_CLASS_SQL = """
WITH a AS (SELECT pclass, TRY_CAST(trim(age) AS DOUBLE) AS age FROM passenger_list)
SELECT pclass, count(*)::BIGINT AS n_rows, count(age)::BIGINT AS n_age, quantile_cont(age, 0.5)::DOUBLE AS median_age
FROM a GROUP BY pclass
"""

# White space trimmed from text cells: space, tab, line feed, carriage return, vertical tab, form feed.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

# A decimal number: optional sign, digits with an optional point (or a leading point), optional exponent.
_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_TYPED = f"""
WITH t AS (SELECT row_id, pclass, survived, trim(sex, {_WS}) AS sex, trim(age, {_WS}) AS age, sibsp, parch,
                  replace(trim(fare, {_WS}), ',', '.') AS fare, trim(embarked, {_WS}) AS embarked
           FROM passenger_list)
SELECT row_id, pclass, survived, nullif(sex, '') AS sex,
       CASE WHEN regexp_matches(age, {_NUMBER}) THEN TRY_CAST(age AS DOUBLE) END AS age, sibsp, parch,
       CASE WHEN regexp_matches(fare, {_NUMBER}) THEN TRY_CAST(fare AS DOUBLE) END AS fare,
       nullif(embarked, '') AS embarked
FROM t
"""

LOAD_CLEAN_SQL = _TYPED

NUMERIC_SUMMARY_SQL = f"""
WITH t AS ({_TYPED}),
long AS (SELECT 'age' AS variable, age AS v FROM t UNION ALL SELECT 'fare', fare FROM t
         UNION ALL SELECT 'sibsp', sibsp::DOUBLE FROM t UNION ALL SELECT 'parch', parch::DOUBLE FROM t
         UNION ALL SELECT 'pclass', pclass::DOUBLE FROM t)
SELECT variable, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max, count(*) FILTER (WHERE v IS NULL)::BIGINT AS n_missing
FROM long GROUP BY variable
"""

MISSING_REPORT_SQL = f"""
WITH cols AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'passenger_list'),
cells AS (FROM (SELECT COLUMNS(*)::VARCHAR FROM passenger_list)
          UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
c AS (SELECT cells.column_name,
             count(*) FILTER (WHERE v IS NULL OR (cols.data_type = 'VARCHAR' AND trim(v, {_WS}) = '')) AS n_missing,
             count(*) AS n_rows
      FROM cells JOIN cols USING (column_name) GROUP BY cells.column_name)
SELECT column_name, n_missing::BIGINT AS n_missing, (100.0 * n_missing / n_rows)::DOUBLE AS pct_missing FROM c
"""

FILL_FARE_PORT_SQL = f"""
WITH t AS ({_TYPED}),
m AS (SELECT quantile_cont(fare, 0.5) AS med FROM t),
p AS (SELECT embarked AS port FROM t WHERE embarked IS NOT NULL GROUP BY embarked
      ORDER BY count(*) DESC, embarked COLLATE "binary" LIMIT 1)
SELECT row_id, coalesce(fare, (SELECT med FROM m))::DOUBLE AS fare, coalesce(embarked, (SELECT port FROM p)) AS embarked
FROM t
"""

GROUP_MODE_EMBARKED_SQL = f"""
WITH t AS ({_TYPED}),
c AS (SELECT pclass, embarked, row_number() OVER (PARTITION BY pclass ORDER BY count(*) DESC,
                                                  embarked COLLATE "binary") AS r
      FROM t WHERE embarked IS NOT NULL GROUP BY pclass, embarked)
SELECT t.row_id, coalesce(t.embarked, c.embarked) AS embarked
FROM t LEFT JOIN c ON c.pclass IS NOT DISTINCT FROM t.pclass AND c.r = 1
"""

OUTCOME_SHARES_SQL = f"""
WITH t AS ({_TYPED}),
c AS (SELECT pclass, sex, survived, count(*) AS n FROM t
      WHERE sex IS NOT NULL AND pclass IS NOT NULL AND survived IS NOT NULL GROUP BY pclass, sex, survived)
SELECT pclass, sex, survived, n::BIGINT AS n, (n / sum(n) OVER (PARTITION BY pclass, sex))::DOUBLE AS share FROM c
"""

AGE_HISTOGRAM_SQL = f"""
WITH t AS (SELECT age FROM ({_TYPED}) WHERE age IS NOT NULL),
b AS (SELECT ceil(age / 0.5 - 0.5)::BIGINT AS k FROM t),
s AS (SELECT min(k) AS k0, max(k) AS k1, count(*) AS n FROM b),
c AS (SELECT k, count(*) AS cnt FROM b GROUP BY k)
SELECT (g.k * 0.5)::DOUBLE AS center, coalesce(c.cnt, 0)::BIGINT AS count,
       (coalesce(c.cnt, 0) / (s.n * 0.5))::DOUBLE AS density
FROM s, range(s.k0, s.k1 + 1) g(k) LEFT JOIN c ON c.k = g.k
"""

FARE_BOX_STATS_SQL = f"""
WITH v AS (SELECT pclass, log10(fare) AS v FROM ({_TYPED}) WHERE fare > 0),
q AS (SELECT pclass, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY pclass)
SELECT q.pclass, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_out
FROM q JOIN v ON v.pclass IS NOT DISTINCT FROM q.pclass
GROUP BY q.pclass, q.n, q.q1, q.median, q.q3
"""

DERIVED_FEATURES_SQL = f"""
WITH t AS ({_TYPED})
SELECT row_id, CASE WHEN fare + 1 > 0 THEN ln(fare + 1) END AS fare_log,
       CASE WHEN age + 1 > 0 THEN ln(age + 1) END AS age_log,
       (sibsp + parch + 1)::INT AS family_size,
       CASE WHEN sibsp + parch + 1 = 1 THEN 1 WHEN sibsp + parch + 1 IS NOT NULL THEN 0 END::INT AS solo,
       CASE WHEN age > 0 AND age <= 12 THEN 'Niño' WHEN age > 12 AND age <= 18 THEN 'Adolescente'
            WHEN age > 18 AND age <= 35 THEN 'Joven' WHEN age > 35 AND age <= 60 THEN 'Adulto'
            WHEN age > 60 AND age <= 100 THEN 'Anciano' END AS age_band
FROM t
"""

FARE_BY_PORT_SQL = """
SELECT nullif(trim(embarked), '') AS embarked, pclass, count(*) AS n,
       median(TRY_CAST(replace(trim(fare), ',', '.') AS DOUBLE)) AS median_fare,
       avg(CASE WHEN survived IS NOT NULL THEN CAST(survived = 1 AS INT) END) AS survival_rate
FROM passenger_list GROUP BY 1, 2
"""

DUPLICATE_ENTRIES_SQL = """
WITH g AS (
  SELECT row_id, min(row_id) OVER (PARTITION BY pclass, survived, name, sex, age, sibsp, parch, ticket, fare, cabin,
                                   embarked, boat, body, home_dest) AS first_row_id
  FROM passenger_list)
SELECT row_id, first_row_id FROM g WHERE row_id > first_row_id
"""

_TEXT = ["name", "sex", "age", "ticket", "fare", "cabin", "embarked", "boat", "home_dest"]
_LISTED = ["row_id", "pclass", "survived", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked", "boat", "body", "home_dest"]


def _gap(column: str) -> str:
    blank = f" OR trim({column}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'NA')" if column in _TEXT else ""
    return f"CASE WHEN {column} IS NULL{blank} THEN '{column}' END"


MISSING_PATTERNS_SQL = f"""
WITH p AS (SELECT list_filter([{", ".join(map(_gap, _LISTED))}], lambda c: c IS NOT NULL) AS gaps FROM passenger_list),
n AS (SELECT gaps, 1 AS one FROM p UNION ALL SELECT CAST([] AS VARCHAR[]), 0)
SELECT array_to_string(gaps, ',') AS missing_columns, CAST(len(gaps) AS INTEGER) AS n_columns, CAST(sum(one) AS BIGINT) AS n,
       100.0 * sum(one) / (SELECT count(*) FROM passenger_list) AS pct
FROM n GROUP BY gaps
"""
