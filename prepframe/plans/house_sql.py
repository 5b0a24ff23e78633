"""Reference SQL (DuckDB dialect) for house queries whose result plain SQL states.

Each constant computes the same table as the query of the same name, over
views named after the tables.  Tests run both and compare.
"""

TUKEY_FENCES_SQL = """
WITH long AS (
  UNPIVOT (SELECT lot_frontage, lot_area, mas_vnr_area, bsmt_fin_sf_1, bsmt_fin_sf_2, bsmt_unf_sf, total_bsmt_sf,
                  first_flr_sf, second_flr_sf, low_qual_fin_sf, gr_liv_area, garage_area, wood_deck_sf,
                  open_porch_sf, enclosed_porch, three_ssn_porch, screen_porch, pool_area, misc_val, sale_price
           FROM house_sales)
  ON COLUMNS(*) INTO NAME column_name VALUE value),
f AS (SELECT column_name, value FROM long WHERE value IS NOT NULL AND isfinite(value)),
q AS (SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM f GROUP BY column_name)
SELECT q.column_name, q.n::BIGINT AS n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE f.value < q1 - 1.5 * (q3 - q1) OR f.value > q3 + 1.5 * (q3 - q1))::BIGINT AS n_out,
       100.0 * count(*) FILTER (WHERE f.value < q1 - 1.5 * (q3 - q1) OR f.value > q3 + 1.5 * (q3 - q1)) / q.n AS pct_out
FROM q JOIN f USING (column_name)
GROUP BY q.column_name, q.n, q1, q3
"""

PRICE_MIDRANKS_SQL = """
SELECT id,
       CASE WHEN sale_price IS NULL OR NOT isfinite(sale_price) THEN NULL
            ELSE rank() OVER (PARTITION BY (sale_price IS NULL OR NOT isfinite(sale_price)) ORDER BY sale_price)
                 + (count(*) OVER (PARTITION BY (sale_price IS NULL OR NOT isfinite(sale_price)), sale_price) - 1) / 2.0
       END::DOUBLE AS rank
FROM house_sales
"""

QUALITY_FREQUENCY_SQL = """
WITH c AS (SELECT overall_qual, count(*) AS n FROM house_sales GROUP BY overall_qual)
SELECT overall_qual, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS pct,
       (sum(n) OVER (ORDER BY overall_qual NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cum_n,
       100.0 * sum(n) OVER (ORDER BY overall_qual NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(n) OVER () AS cum_pct
FROM c
"""

PRICE_BY_NEIGHBORHOOD_SQL = """
SELECT neighborhood, count(p)::BIGINT AS n, min(p) AS min, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median,
       avg(p) AS mean, quantile_cont(p, 0.75) AS q3, max(p) AS max, stddev_samp(p) AS sd
FROM (SELECT neighborhood, CASE WHEN isfinite(sale_price) THEN sale_price END AS p FROM house_sales)
GROUP BY neighborhood
"""

SALES_BY_DISTRICT_YEAR_SQL = """
SELECT neighborhood, yr_sold, count(*)::BIGINT AS n FROM house_sales GROUP BY neighborhood, yr_sold
"""

RULE_CHECK_SQL = """
SELECT id, NOT (sale_price > 0) AS r1, NOT (lot_area > 0) AS r2, NOT (total_bsmt_sf >= 0) AS r3,
       NOT (gr_liv_area >= first_flr_sf) AS r4, NOT (year_built <= yr_sold) AS r5,
       (coalesce((NOT (sale_price > 0))::INT, 0) + coalesce((NOT (lot_area > 0))::INT, 0)
        + coalesce((NOT (total_bsmt_sf >= 0))::INT, 0) + coalesce((NOT (gr_liv_area >= first_flr_sf))::INT, 0)
        + coalesce((NOT (year_built <= yr_sold))::INT, 0))::INT AS n_violated
FROM house_sales
"""

ROWS_BY_VIOLATIONS_SQL = """
SELECT n_violated, count(*)::BIGINT AS n_rows FROM (""" + RULE_CHECK_SQL + """) GROUP BY n_violated
"""

ZSCORES_SQL = """
WITH s AS (SELECT avg(sale_price) m1, stddev_samp(sale_price) s1, avg(gr_liv_area) m2, stddev_samp(gr_liv_area) s2,
                  avg(lot_area) m3, stddev_samp(lot_area) s3, avg(total_bsmt_sf) m4, stddev_samp(total_bsmt_sf) s4,
                  avg(garage_area) m5, stddev_samp(garage_area) s5 FROM house_sales)
SELECT id, CASE WHEN s1 > 0 THEN (sale_price - m1) / s1 END AS sale_price_z,
       CASE WHEN s2 > 0 THEN (gr_liv_area - m2) / s2 END AS gr_liv_area_z,
       CASE WHEN s3 > 0 THEN (lot_area - m3) / s3 END AS lot_area_z,
       CASE WHEN s4 > 0 THEN (total_bsmt_sf - m4) / s4 END AS total_bsmt_sf_z,
       CASE WHEN s5 > 0 THEN (garage_area - m5) / s5 END AS garage_area_z
FROM house_sales, s
"""

FRONTAGE_GROUP_MEDIAN_SQL = """
WITH m AS (SELECT neighborhood, median(lot_frontage) AS med FROM house_sales GROUP BY neighborhood)
SELECT h.id, coalesce(h.lot_frontage, m.med)::DOUBLE AS lot_frontage, h.lot_frontage IS NULL AS imputed
FROM house_sales h JOIN m ON h.neighborhood IS NOT DISTINCT FROM m.neighborhood
"""

TOP_NEIGHBORHOODS_SQL = """
WITH g AS (SELECT neighborhood, median(sale_price) AS median_price, count(*) AS n FROM house_sales
           WHERE neighborhood IS NOT NULL GROUP BY neighborhood HAVING count(sale_price) > 0)
SELECT (row_number() OVER (ORDER BY median_price DESC, neighborhood))::INT AS rank, neighborhood, median_price,
       n::BIGINT AS n
FROM g ORDER BY median_price DESC, neighborhood LIMIT 10
"""

PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT sale_price AS x FROM house_sales WHERE sale_price IS NOT NULL AND isfinite(sale_price)),
s AS (SELECT count(*) AS n, min(x) AS mn, (max(x) - min(x)) / 29 AS w FROM v),
b AS (SELECT least(greatest(ceil((x - (mn - w / 2)) / w), 1), 30)::INT AS bin FROM v, s WHERE w > 0),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, (mn - w / 2) + (g.bin - 1) * w AS lower, (mn - w / 2) + g.bin * w AS upper,
       coalesce(cnt, 0)::BIGINT AS count, coalesce(cnt, 0) / (n * w) AS density
FROM s, range(1, 31) g(bin) LEFT JOIN c ON c.bin = g.bin
WHERE w > 0
"""

# Every column of house_sales as text, one row per (row, column), nulls kept.
_ALL_CELLS = """
FROM (SELECT COLUMNS(*)::VARCHAR FROM house_sales) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
"""

MISSING_REPORT_SQL = """
WITH c AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_missing, count(*) AS n_rows
           FROM (""" + _ALL_CELLS + """) GROUP BY column_name)
SELECT column_name, n_missing::BIGINT AS n_missing, (100.0 * n_missing / n_rows)::DOUBLE AS pct_missing
FROM c WHERE n_missing > 0
"""

DISTINCT_COUNTS_SQL = """
SELECT column_name, (count(DISTINCT v) + (count(*) FILTER (WHERE v IS NULL) > 0)::INT)::BIGINT AS n_distinct
FROM (""" + _ALL_CELLS + """) GROUP BY column_name
"""

DOMINANT_SHARE_SQL = """
WITH c AS (SELECT column_name, v, count(*) AS k FROM (""" + _ALL_CELLS + """) WHERE column_name <> 'id'
           GROUP BY column_name, v),
s AS (SELECT column_name, sum(k) FILTER (WHERE v IS NOT NULL) AS n_nonnull,
             max(k) FILTER (WHERE v IS NOT NULL) AS top_count FROM c GROUP BY column_name)
SELECT column_name, coalesce(n_nonnull, 0)::BIGINT AS n_nonnull, top_count::BIGINT AS top_count,
       CASE WHEN n_nonnull > 0 THEN 100.0 * top_count / n_nonnull END::DOUBLE AS dominant_pct
FROM s
"""

TABLE_OVERVIEW_SQL = """
WITH cols AS (SELECT data_type FROM information_schema.columns WHERE table_name = 'house_sales')
SELECT (SELECT count(*) FROM house_sales)::BIGINT AS n_rows,
       (SELECT count(*) FROM cols)::INT AS n_columns,
       (SELECT count(*) FROM cols WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT',
                                                     'DOUBLE'))::INT AS n_numeric,
       (SELECT count(*) FROM cols WHERE data_type = 'VARCHAR')::INT AS n_text,
       (SELECT count(*) FROM (""" + _ALL_CELLS + """) WHERE v IS NULL)::BIGINT AS missing_cells
"""

PRICE_BY_MONTH_SQL = """
SELECT mo_sold,
       CASE WHEN mo_sold BETWEEN 1 AND 12
            THEN ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][mo_sold] END
         AS month,
       count(*)::BIGINT AS n, quantile_cont(sale_price, 0.5)::DOUBLE AS median_price
FROM house_sales GROUP BY mo_sold
"""

VIOLATION_SUMMARY_SQL = """
SELECT rule, rule_text, n_violations::BIGINT AS n_violations, n_unknown::BIGINT AS n_unknown FROM (
  SELECT 'r1' AS rule, 'sale_price > 0' AS rule_text, count(*) FILTER (WHERE NOT (sale_price > 0)) AS n_violations,
         count(*) FILTER (WHERE sale_price IS NULL) AS n_unknown FROM house_sales
  UNION ALL
  SELECT 'r2', 'lot_area > 0', count(*) FILTER (WHERE NOT (lot_area > 0)),
         count(*) FILTER (WHERE lot_area IS NULL) FROM house_sales
  UNION ALL
  SELECT 'r3', 'total_bsmt_sf >= 0', count(*) FILTER (WHERE NOT (total_bsmt_sf >= 0)),
         count(*) FILTER (WHERE total_bsmt_sf IS NULL) FROM house_sales
  UNION ALL
  SELECT 'r4', 'gr_liv_area >= first_flr_sf', count(*) FILTER (WHERE NOT (gr_liv_area >= first_flr_sf)),
         count(*) FILTER (WHERE gr_liv_area IS NULL OR first_flr_sf IS NULL) FROM house_sales
  UNION ALL
  SELECT 'r5', 'year_built <= yr_sold', count(*) FILTER (WHERE NOT (year_built <= yr_sold)),
         count(*) FILTER (WHERE year_built IS NULL OR yr_sold IS NULL) FROM house_sales)
"""

FILL_ABSENT_SQL = """
SELECT id,
  CASE WHEN alley IS NULL OR alley = '' THEN 'None' ELSE alley END AS alley,
  CASE WHEN pool_qc IS NULL OR pool_qc = '' THEN 'None' ELSE pool_qc END AS pool_qc,
  CASE WHEN fence IS NULL OR fence = '' THEN 'None' ELSE fence END AS fence,
  CASE WHEN misc_feature IS NULL OR misc_feature = '' THEN 'None' ELSE misc_feature END AS misc_feature,
  CASE WHEN fireplace_qu IS NULL OR fireplace_qu = '' THEN 'None' ELSE fireplace_qu END AS fireplace_qu,
  CASE WHEN garage_type IS NULL OR garage_type = '' THEN 'None' ELSE garage_type END AS garage_type,
  CASE WHEN garage_finish IS NULL OR garage_finish = '' THEN 'None' ELSE garage_finish END AS garage_finish,
  CASE WHEN garage_qual IS NULL OR garage_qual = '' THEN 'None' ELSE garage_qual END AS garage_qual,
  CASE WHEN garage_cond IS NULL OR garage_cond = '' THEN 'None' ELSE garage_cond END AS garage_cond,
  CASE WHEN bsmt_qual IS NULL OR bsmt_qual = '' THEN 'None' ELSE bsmt_qual END AS bsmt_qual,
  CASE WHEN bsmt_cond IS NULL OR bsmt_cond = '' THEN 'None' ELSE bsmt_cond END AS bsmt_cond,
  CASE WHEN bsmt_exposure IS NULL OR bsmt_exposure = '' THEN 'None' ELSE bsmt_exposure END AS bsmt_exposure,
  CASE WHEN bsmt_fin_type_1 IS NULL OR bsmt_fin_type_1 = '' THEN 'None' ELSE bsmt_fin_type_1 END AS bsmt_fin_type_1,
  CASE WHEN bsmt_fin_type_2 IS NULL OR bsmt_fin_type_2 = '' THEN 'None' ELSE bsmt_fin_type_2 END AS bsmt_fin_type_2,
  CASE WHEN mas_vnr_type IS NULL OR mas_vnr_type = '' THEN 'None' ELSE mas_vnr_type END AS mas_vnr_type,
  coalesce(mas_vnr_area, 0)::DOUBLE AS mas_vnr_area,
  coalesce(garage_yr_blt, 0)::INT AS garage_yr_blt
FROM house_sales
"""

PRICE_BY_FLAG_SQL = """
WITH f AS (
  SELECT sale_price,
         CASE WHEN garage_area > 0 THEN 'Sí' WHEN garage_area IS NOT NULL THEN 'No' END AS has_garage,
         CASE WHEN pool_area > 0 THEN 'Sí' WHEN pool_area IS NOT NULL THEN 'No' END AS has_pool,
         CASE WHEN fireplaces > 0 THEN 'Sí' WHEN fireplaces IS NOT NULL THEN 'No' END AS has_fireplace,
         CASE WHEN total_bsmt_sf > 0 THEN 'Sí' WHEN total_bsmt_sf IS NOT NULL THEN 'No' END AS has_basement
  FROM house_sales),
long AS (SELECT 'has_garage' AS flag, has_garage AS value, sale_price FROM f
         UNION ALL SELECT 'has_pool', has_pool, sale_price FROM f
         UNION ALL SELECT 'has_fireplace', has_fireplace, sale_price FROM f
         UNION ALL SELECT 'has_basement', has_basement, sale_price FROM f)
SELECT flag, value, count(*)::BIGINT AS n, quantile_cont(sale_price, 0.5)::DOUBLE AS median_price
FROM long GROUP BY flag, value
"""

_MINMAX_COLUMNS = ["sale_price", "gr_liv_area", "lot_area", "total_bsmt_sf", "garage_area"]

MINMAX_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"min(CASE WHEN isfinite({c}) THEN {c} END) AS mn_{c}, "
                f"max(CASE WHEN isfinite({c}) THEN {c} END) AS mx_{c}" for c in _MINMAX_COLUMNS)
    + " FROM house_sales)\nSELECT id, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR NOT isfinite({c}) THEN NULL WHEN mx_{c} = mn_{c} THEN 0.0 "
                f"ELSE ({c} - mn_{c}) / (mx_{c} - mn_{c}) END::DOUBLE AS {c}_mm" for c in _MINMAX_COLUMNS)
    + "\nFROM house_sales, s\n"
)

# Integer and double columns of house_sales described one by one (the key and the nominal code left out).
_DESCRIBED = ["lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
              "mas_vnr_area", "bsmt_fin_sf_1", "bsmt_fin_sf_2", "bsmt_unf_sf", "total_bsmt_sf", "first_flr_sf",
              "second_flr_sf", "low_qual_fin_sf", "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath", "full_bath",
              "half_bath", "bedroom_abv_gr", "kitchen_abv_gr", "tot_rms_abv_grd", "fireplaces", "garage_yr_blt",
              "garage_cars", "garage_area", "wood_deck_sf", "open_porch_sf", "enclosed_porch", "three_ssn_porch",
              "screen_porch", "pool_area", "misc_val", "mo_sold", "yr_sold", "sale_price"]

DESCRIBE_NUMERIC_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM house_sales" for c in _DESCRIBED) + "),\n"
    + """f AS (SELECT column_name, CASE WHEN isfinite(x) THEN x END AS x FROM long),
m AS (SELECT column_name, avg(x) AS mean FROM f GROUP BY column_name),
s AS (SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min, max(x) AS max,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
             avg(power(x - m.mean, 2)) AS m2, avg(power(x - m.mean, 3)) AS m3, avg(power(x - m.mean, 4)) AS m4
      FROM f JOIN m USING (column_name) GROUP BY column_name)
SELECT column_name, n::BIGINT AS n, mean, median, sd, min, q1, q3, max,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / power(m2, 2) END AS kurtosis
FROM s
""")

LOG_FEATURES_SQL = """
SELECT id,
  CASE WHEN lot_area + 1 > 0 AND isfinite(lot_area) THEN ln(lot_area + 1) END AS lot_area_log,
  CASE WHEN gr_liv_area + 1 > 0 AND isfinite(gr_liv_area) THEN ln(gr_liv_area + 1) END AS gr_liv_area_log,
  CASE WHEN lot_frontage + 1 > 0 AND isfinite(lot_frontage) THEN ln(lot_frontage + 1) END AS lot_frontage_log,
  CASE WHEN mas_vnr_area + 1 > 0 AND isfinite(mas_vnr_area) THEN ln(mas_vnr_area + 1) END AS mas_vnr_area_log,
  CASE WHEN total_bsmt_sf + 1 > 0 AND isfinite(total_bsmt_sf) THEN ln(total_bsmt_sf + 1) END AS total_bsmt_sf_log,
  CASE WHEN garage_area + 1 > 0 AND isfinite(garage_area) THEN ln(garage_area + 1) END AS garage_area_log,
  CASE WHEN sale_price > 0 AND isfinite(sale_price) THEN ln(sale_price) END AS log_sale_price
FROM house_sales
"""

_CLAMPED = ["sale_price", "lot_area", "lot_frontage", "gr_liv_area", "total_bsmt_sf", "garage_area", "mas_vnr_area"]

WINSORIZE_SQL = (
    "WITH b AS (SELECT "
    + ", ".join(f"quantile_cont(CASE WHEN isfinite({c}) THEN {c} END, 0.01) AS lo_{c}, "
                f"quantile_cont(CASE WHEN isfinite({c}) THEN {c} END, 0.99) AS hi_{c}" for c in _CLAMPED)
    + " FROM house_sales)\nSELECT id, "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN NULL ELSE greatest(lo_{c}, least({c}, hi_{c})) END AS {c}"
                for c in _CLAMPED)
    + "\nFROM house_sales, b\n"
)

NEIGHBORHOOD_ORDER_SQL = """
WITH g AS (SELECT neighborhood, quantile_cont(sale_price, 0.5) AS median_price FROM house_sales
           WHERE neighborhood IS NOT NULL GROUP BY neighborhood)
SELECT neighborhood, median_price::DOUBLE AS median_price,
       (row_number() OVER (ORDER BY median_price ASC NULLS LAST, neighborhood COLLATE "binary"))::INT AS position
FROM g
"""

ORDINAL_CODES_SQL = """
WITH lv AS (SELECT scale, level, position FROM level_orders),
h AS (SELECT id, exter_qual, exter_cond, bsmt_qual, bsmt_cond, heating_qc, kitchen_qual, fireplace_qu, garage_qual,
             garage_cond, bsmt_exposure, garage_finish, paved_drive FROM house_sales)
SELECT id,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.exter_qual, 'None')) AS exter_qual,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.exter_cond, 'None')) AS exter_cond,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.bsmt_qual, 'None')) AS bsmt_qual,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.bsmt_cond, 'None')) AS bsmt_cond,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.heating_qc, 'None')) AS heating_qc,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.kitchen_qual, 'None')) AS kitchen_qual,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.fireplace_qu, 'None')) AS fireplace_qu,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.garage_qual, 'None')) AS garage_qual,
  (SELECT position FROM lv WHERE scale = 'quality' AND level = coalesce(h.garage_cond, 'None')) AS garage_cond,
  (SELECT position FROM lv WHERE scale = 'exposure' AND level = coalesce(h.bsmt_exposure, 'None')) AS bsmt_exposure,
  (SELECT position FROM lv WHERE scale = 'garage_finish' AND level = coalesce(h.garage_finish, 'None'))
    AS garage_finish,
  (SELECT position FROM lv WHERE scale = 'paved' AND level = h.paved_drive) AS paved_drive
FROM h
"""

ONE_HOT_SQL = """
WITH lv AS (
  SELECT 'bldg_type' AS source_column, level FROM (
    SELECT level, row_number() OVER (ORDER BY level COLLATE "binary") AS k
    FROM (SELECT DISTINCT bldg_type AS level FROM house_sales WHERE bldg_type IS NOT NULL)) WHERE k > 1
  UNION ALL
  SELECT 'sale_condition', level FROM (
    SELECT level, row_number() OVER (ORDER BY level COLLATE "binary") AS k
    FROM (SELECT DISTINCT sale_condition AS level FROM house_sales WHERE sale_condition IS NOT NULL)) WHERE k > 1)
SELECT h.id, lv.source_column, lv.source_column || '_' || lv.level AS dummy_name,
       (CASE lv.source_column WHEN 'bldg_type' THEN h.bldg_type ELSE h.sale_condition END = lv.level)::INT AS value
FROM house_sales h, lv
"""

TOP_LEVELS_SQL = """
WITH c AS (SELECT column_name, v AS level, count(*) AS n
      FROM (FROM (SELECT ms_zoning, street, alley, lot_shape, land_contour, utilities, lot_config, land_slope,
                         neighborhood, condition_1, condition_2, bldg_type, house_style, roof_style, roof_matl,
                         exterior_1st, exterior_2nd, mas_vnr_type, exter_qual, exter_cond, foundation, bsmt_qual,
                         bsmt_cond, bsmt_exposure, bsmt_fin_type_1, bsmt_fin_type_2, heating, heating_qc,
                         central_air, electrical, kitchen_qual, functional, fireplace_qu, garage_type,
                         garage_finish, garage_qual, garage_cond, paved_drive, pool_qc, fence, misc_feature,
                         sale_type, sale_condition FROM house_sales)
            UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
      GROUP BY column_name, v),
r AS (SELECT column_name, level, n,
             row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level COLLATE "binary" ASC NULLS LAST) AS rank
      FROM c)
SELECT column_name, rank::INT AS rank, level, n::BIGINT AS n FROM r WHERE rank <= 15
"""

PRICE_TERCILES_SQL = """
WITH b AS (SELECT quantile_cont(p, 0.0) AS b0, quantile_cont(p, 0.33) AS b1, quantile_cont(p, 0.66) AS b2,
                  quantile_cont(p, 1.0) AS b3
           FROM (SELECT CASE WHEN isfinite(sale_price) THEN sale_price END AS p FROM house_sales))
SELECT id, CASE WHEN sale_price IS NULL OR NOT isfinite(sale_price) THEN NULL
                WHEN sale_price >= b0 AND sale_price <= b1 THEN 'Bajo'
                WHEN sale_price > b1 AND sale_price <= b2 THEN 'Medio'
                WHEN sale_price > b2 AND sale_price <= b3 THEN 'Alto' END AS price_range
FROM house_sales, b
"""

BOX_STATS_SQL = """
WITH v AS (SELECT overall_qual, sale_price AS v FROM house_sales WHERE isfinite(sale_price)),
q AS (SELECT overall_qual, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY overall_qual)
SELECT q.overall_qual, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_out
FROM q JOIN v ON v.overall_qual IS NOT DISTINCT FROM q.overall_qual
GROUP BY q.overall_qual, q.n, q.q1, q.median, q.q3
"""

LONG_FORM_SQL = """
FROM (SELECT id, lot_frontage, lot_area, mas_vnr_area, bsmt_fin_sf_1, bsmt_fin_sf_2, bsmt_unf_sf, total_bsmt_sf,
             first_flr_sf, second_flr_sf, low_qual_fin_sf, gr_liv_area, garage_area, wood_deck_sf, open_porch_sf,
             enclosed_porch, three_ssn_porch, screen_porch, pool_area, misc_val, sale_price FROM house_sales)
UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (id))))
SELECT id, variable, value
"""

SLOPE_BY_QUALITY_SQL = """
WITH xy AS (SELECT overall_qual, gr_liv_area AS x, sale_price AS y FROM house_sales
            WHERE isfinite(gr_liv_area) AND isfinite(sale_price)),
s AS (SELECT overall_qual, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my FROM xy GROUP BY overall_qual HAVING count(*) >= 2)
SELECT overall_qual, n::BIGINT AS n, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s
"""

PRICE_CORRELATION_RANK_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, "
        f"regr_sxy(CASE WHEN isfinite(sale_price) THEN sale_price END, CASE WHEN isfinite({c}) THEN {c} END) AS sxy, "
        f"regr_sxx(CASE WHEN isfinite(sale_price) THEN sale_price END, CASE WHEN isfinite({c}) THEN {c} END) AS sxx, "
        f"regr_syy(CASE WHEN isfinite(sale_price) THEN sale_price END, CASE WHEN isfinite({c}) THEN {c} END) AS syy, "
        f"regr_count(CASE WHEN isfinite(sale_price) THEN sale_price END, CASE WHEN isfinite({c}) THEN {c} END) AS n "
        f"FROM house_sales" for c in _DESCRIBED if c != "sale_price") + "),\n"
    + """r AS (SELECT column_name, sxy / sqrt(sxx * syy) AS r FROM c WHERE n >= 2 AND sxx > 0 AND syy > 0)
SELECT (row_number() OVER (ORDER BY abs(r) DESC, column_name COLLATE "binary"))::INT AS rank, column_name, r
FROM r ORDER BY abs(r) DESC, column_name COLLATE "binary" LIMIT 10
""")

_MODE_FILLED = ["electrical", "ms_zoning", "functional", "kitchen_qual", "exterior_1st", "exterior_2nd", "sale_type",
                "utilities"]

FILL_MODE_SQL = (
    "SELECT id, " + ", ".join(
        f"coalesce({c}, (SELECT {c} FROM house_sales WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} COLLATE \"binary\" LIMIT 1)) AS {c}" for c in _MODE_FILLED)
    + "\nFROM house_sales\n"
)

LOW_VARIANCE_COLUMNS_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, var_samp(CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END) AS variance "
        f"FROM house_sales" for c in ["ms_subclass", *_DESCRIBED]) + ")\n"
    + "SELECT column_name, variance FROM v WHERE variance < 1 OR variance IS NULL\n"
)

DERIVED_FEATURES_SQL = """
SELECT id, (yr_sold - year_built)::INT AS house_age, (yr_sold - year_remod_add)::INT AS remod_age,
       total_bsmt_sf + first_flr_sf + second_flr_sf AS total_sf,
       full_bath + 0.5 * half_bath + bsmt_full_bath + 0.5 * bsmt_half_bath AS total_baths,
       open_porch_sf + enclosed_porch + three_ssn_porch + screen_porch AS total_porch_sf,
       overall_qual * (total_bsmt_sf + first_flr_sf + second_flr_sf) AS qual_sf,
       overall_qual * gr_liv_area AS qual_gr_liv, (overall_qual * overall_cond)::INT AS overall_score,
       CASE WHEN pool_area > 0 THEN 'Sí' WHEN pool_area IS NOT NULL THEN 'No' END AS has_pool,
       CASE WHEN garage_area > 0 THEN 'Sí' WHEN garage_area IS NOT NULL THEN 'No' END AS has_garage,
       CASE WHEN fireplaces > 0 THEN 'Sí' WHEN fireplaces IS NOT NULL THEN 'No' END AS has_fireplace,
       CASE WHEN total_bsmt_sf > 0 THEN 'Sí' WHEN total_bsmt_sf IS NOT NULL THEN 'No' END AS has_basement,
       CASE WHEN year_remod_add > year_built THEN 'Sí'
            WHEN year_remod_add IS NOT NULL AND year_built IS NOT NULL THEN 'No' END AS remodeled
FROM house_sales
"""

LOCALIZE_ERRORS_SQL = """
WITH f AS (
  SELECT id, list_filter([CASE WHEN NOT (lot_area > 0) THEN 'lot_area' END,
                          CASE WHEN NOT (year_built <= yr_sold) THEN 'year_built' END,
                          CASE WHEN NOT (total_bsmt_sf >= 0) THEN 'total_bsmt_sf' END,
                          CASE WHEN NOT (gr_liv_area >= first_flr_sf) THEN 'first_flr_sf' END,
                          CASE WHEN NOT (sale_price > 0) THEN 'sale_price' END], lambda x: x IS NOT NULL) AS fields
  FROM house_sales)
SELECT id, fields, len(fields)::INT AS weight FROM f WHERE len(fields) > 0
"""

WINSORIZE_EFFECT_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS x FROM house_sales WHERE isfinite({c})" for c in _CLAMPED) + "),\n"
    + """b AS (SELECT column_name, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi FROM long GROUP BY column_name),
both_phases AS (SELECT column_name, 'before' AS phase, x FROM long
                UNION ALL
                SELECT column_name, 'after', greatest(lo, least(x, hi)) FROM long JOIN b USING (column_name)),
m AS (SELECT column_name, phase, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM both_phases GROUP BY column_name, phase)
SELECT column_name, phase, max(x) AS max, stddev_samp(x) AS sd,
       CASE WHEN avg(power(x - mean, 2)) > 0 THEN avg(power(x - mean, 3)) / power(avg(power(x - mean, 2)), 1.5) END
         AS skewness,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_tukey
FROM both_phases JOIN m USING (column_name, phase)
GROUP BY column_name, phase
""")

BOXCOX_PROFILE_SQL = """
WITH v AS (SELECT sale_price AS x FROM house_sales WHERE isfinite(sale_price) AND sale_price > 0),
g AS (SELECT exp(avg(ln(x))) AS g, count(*) AS n FROM v),
lam AS (SELECT (i / 10.0)::DOUBLE AS lam FROM range(-20, 21) r(i)),
y AS (SELECT lam, CASE WHEN lam = 0 THEN ln(x / g) ELSE (power(x / g, lam) - 1) / lam END AS y FROM v, g, lam),
ll AS (SELECT lam, -(any_value(g.n) / 2.0) * ln(var_pop(y) * any_value(g.n)) AS loglik FROM y, g GROUP BY lam)
SELECT lam AS "lambda", loglik, row_number() OVER (ORDER BY loglik DESC, lam) = 1 AS best FROM ll
"""

PRICE_CHANGE_SQL = """
WITH p AS (
  SELECT neighborhood, yr_sold, count(*) AS n, median(sale_price) AS median_price
  FROM house_sales WHERE neighborhood IS NOT NULL AND yr_sold IS NOT NULL AND isfinite(sale_price)
  GROUP BY ALL)
SELECT p.neighborhood, p.yr_sold, p.n, p.median_price,
       100 * (p.median_price / nullif(b.median_price, 0) - 1) AS change_pct
FROM p LEFT JOIN p b ON b.neighborhood = p.neighborhood AND b.yr_sold = p.yr_sold - 1
"""

DUPLICATE_SALES_SQL = """
WITH g AS (
  SELECT id, min(id) OVER w AS kept_id, count(*) OVER w AS n_sales
  FROM (SELECT id, row(*COLUMNS(* EXCLUDE (id))) AS r FROM house_sales)
  WINDOW w AS (PARTITION BY r))
SELECT id, kept_id, n_sales, id = kept_id AS keep FROM g WHERE n_sales > 1
"""

TOP_DISTRICTS_CLEANED_SQL = """
WITH s AS (
  SELECT neighborhood, CASE WHEN isfinite(sale_price) THEN sale_price END AS price,
         CASE WHEN isfinite(lot_frontage) THEN lot_frontage END AS frontage, CASE WHEN isfinite(lot_area) THEN lot_area END AS area
  FROM house_sales),
bounds AS (SELECT quantile_cont(area, 0.01) AS low, quantile_cont(area, 0.99) AS high FROM s),
medians AS (SELECT neighborhood, median(frontage) AS usual, median(price) AS median_price FROM s WHERE neighborhood IS NOT NULL GROUP BY 1),
cleaned AS (
  SELECT neighborhood, median_price, coalesce(frontage, usual) AS frontage,
         CASE WHEN area IS NOT NULL THEN least(greatest(area, low), high) END AS area
  FROM s JOIN medians USING (neighborhood) CROSS JOIN bounds)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, neighborhood) AS INTEGER) AS rank, neighborhood, median_price, count(*) AS n,
       avg(frontage) AS mean_frontage, avg(area) AS mean_lot_area
FROM cleaned WHERE median_price IS NOT NULL GROUP BY neighborhood, median_price ORDER BY rank LIMIT 10
"""

_AMOUNTS = ["lot_frontage", "lot_area", "gr_liv_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "yr_sold", "year_built", "overall_qual"]
_SCALED = ["lot_frontage", "lot_area", "gr_liv_area", "total_bsmt_sf", "total_sf", "house_age"]


def _dummies(column: str) -> str:
    levels = f"(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), []) FROM house_sales WHERE {column} IS NOT NULL)"
    return f"list_transform({levels}[2:], lambda v: CAST(coalesce(v = {column}, false) AS INTEGER))"


MODEL_TABLE_SQL = f"""
WITH s AS (
  SELECT id, sale_price, neighborhood, bldg_type, sale_condition, exter_qual, kitchen_qual,
         {", ".join(f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS {c}" for c in _AMOUNTS)}
  FROM house_sales),
grouped AS (SELECT *, median(lot_frontage) OVER (PARTITION BY neighborhood) AS usual FROM s),
medians AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _AMOUNTS)} FROM s),
filled AS (
  SELECT id, sale_price, neighborhood, bldg_type, sale_condition, exter_qual, kitchen_qual,
         coalesce(lot_frontage, usual, m_lot_frontage) AS lot_frontage, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _AMOUNTS[1:])}
  FROM grouped CROSS JOIN medians),
derived AS (SELECT *, yr_sold - year_built AS house_age, total_bsmt_sf + first_flr_sf + second_flr_sf AS total_sf FROM filled),
spread AS (SELECT {", ".join(f"avg({c}) AS a_{c}, stddev_samp({c}) AS s_{c}" for c in _SCALED)} FROM derived)
SELECT id, {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - a_{c}) / s_{c} ELSE 0 END AS {c}_z" for c in _SCALED)}, overall_qual,
       (SELECT position FROM level_orders WHERE scale = 'quality' AND level = coalesce(exter_qual, 'None')) AS exter_qual,
       (SELECT position FROM level_orders WHERE scale = 'quality' AND level = coalesce(kitchen_qual, 'None')) AS kitchen_qual,
       list_concat({_dummies("neighborhood")}, {_dummies("bldg_type")}, {_dummies("sale_condition")}) AS dummies,
       CASE WHEN sale_price > 0 AND isfinite(sale_price) THEN ln(sale_price) END AS log_price
FROM derived CROSS JOIN spread
"""
