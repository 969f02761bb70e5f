"""Reference SQL (DuckDB dialect) stating what the preparation and report jobs return.

Each constant is a full query over views named after the stored tables.  The
tests run them in DuckDB and compare with the Spark jobs; they are written
independently of the Spark plans (calendar grids by generate_series, lags by
self-joins) so a shared mistake is unlikely.  Parameters are the jobs' defaults.
"""

K = "country, market, product, unit"
_BY = "PARTITION BY country, market, product, unit"

_COUNTING = """counting AS (
  SELECT trim(country) AS country, market, trim(product) AS product, unit,
         CAST(timezone('UTC', time) AS DATE) AS ds, value
  FROM fuel_prices
  WHERE time IS NOT NULL
    AND timezone('UTC', time) = date_trunc('month', timezone('UTC', time))
    AND value IS NOT NULL AND NOT isnan(value)
)"""

_PANEL = _COUNTING + """,
monthly AS (
  SELECT country, market, product, unit, ds, avg(value) AS y FROM counting GROUP BY ALL
),
bounds AS (
  SELECT country, market, product, unit, min(ds) AS lo, max(ds) AS hi FROM monthly GROUP BY ALL
),
grid AS (
  SELECT country, market, product, unit,
         CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ds
  FROM bounds
),
panel AS (
  SELECT g.country, g.market, g.product, g.unit, g.ds, m.y
  FROM grid g LEFT JOIN monthly m USING (country, market, product, unit, ds)
)"""

_FILLED = _PANEL + f""",
indexed AS (
  SELECT *, row_number() OVER ({_BY} ORDER BY ds) - 1 AS t FROM panel
),
known AS (
  SELECT *,
    last_value(CASE WHEN y IS NOT NULL THEN t END IGNORE NULLS)
      OVER ({_BY} ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(y IGNORE NULLS)
      OVER ({_BY} ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN y IS NOT NULL THEN t END IGNORE NULLS)
      OVER ({_BY} ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(y IGNORE NULLS)
      OVER ({_BY} ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM indexed
),
filled AS (
  SELECT country, market, product, unit, ds,
    CASE WHEN y IS NOT NULL THEN y
         WHEN pv IS NULL THEN NULL
         WHEN nv IS NULL THEN pv
         ELSE pv + (nv - pv) * (t - pt) / (nt - pt) END AS y,
    y IS NULL AS filled
  FROM known
)"""

_LOGS = _FILLED + f""",
positive AS (
  SELECT *, max(CASE WHEN y <= 0 THEN 1 ELSE 0 END) OVER ({_BY}) AS bad FROM filled
),
logs AS (
  SELECT country, market, product, unit, ds, ln(y) AS y FROM positive WHERE bad = 0
)"""

_RETURNS = _LOGS + f""",
returns AS (
  SELECT country, market, product, unit, ds, y - prev AS dy FROM (
    SELECT *, lag(y) OVER ({_BY} ORDER BY ds) AS prev,
              row_number() OVER ({_BY} ORDER BY ds) AS rn FROM logs
  ) WHERE rn > 1
)"""

PRICE_PANEL_SQL = "WITH " + _PANEL + f"\nSELECT {K}, ds, y FROM panel"

FILLED_PANEL_SQL = "WITH " + _FILLED + f"\nSELECT {K}, ds, y, filled FROM filled"

LOG_PANEL_SQL = "WITH " + _LOGS + f"\nSELECT {K}, ds, y FROM logs"

LOG_RETURNS_SQL = "WITH " + _RETURNS + f"\nSELECT {K}, ds, dy FROM returns"

FILTERED_SERIES_SQL = "WITH " + _PANEL + f"\nSELECT {K}, ds, y FROM panel WHERE country = 'Varesia' AND unit = 'USD'"

MISSING_MONTHS_SQL = "WITH " + _PANEL + f"\nSELECT {K}, ds FROM panel WHERE y IS NULL"

SLICED_PANEL_SQL = "WITH " + _PANEL + (
    f"\nSELECT {K}, ds, y FROM panel WHERE ds >= DATE '2017-01-01' AND ds <= DATE '2023-06-01'"
)

CONVERTED_UNITS_SQL = "WITH " + _PANEL + f"""
SELECT {K}, ds, y FROM panel
UNION ALL
SELECT country, market, 'Light fuel oil (unit/Litre)' AS product, unit, ds, y / 1000.0 AS y
FROM panel WHERE product = 'Light fuel oil (unit/1000 litres)'"""

SEASONAL_DIFFERENCE_SQL = "WITH " + _LOGS + f"""
SELECT {K}, ds, z FROM (
  SELECT {K}, ds, y - lag(y, 12) OVER ({_BY} ORDER BY ds) AS z,
         row_number() OVER ({_BY} ORDER BY ds) AS rn
  FROM logs
) WHERE rn > 12"""

FRACTION_SPLIT_SQL = "WITH " + _LOGS + f"""
SELECT {K}, ds, y,
  CASE WHEN row_number() OVER ({_BY} ORDER BY ds) - 1 < floor(count(*) OVER ({_BY}) * CAST(0.9 AS DOUBLE))
       THEN 'train' ELSE 'test' END AS split
FROM logs"""

_DATE_SPLIT = _LOGS + f""",
date_split AS (
  SELECT {K}, 'train' AS split, ds, y FROM logs WHERE ds <= DATE '2022-02-01'
  UNION ALL
  SELECT {K}, 'validation', ds, y FROM logs WHERE ds >= DATE '2022-02-01' AND ds <= DATE '2023-10-01'
  UNION ALL
  SELECT {K}, 'test', ds, y FROM logs WHERE ds >= DATE '2023-10-01'
)"""

DATE_SPLIT_SQL = "WITH " + _DATE_SPLIT + f"\nSELECT {K}, split, ds, y FROM date_split"

SPLIT_EXTENT_SQL = "WITH " + _DATE_SPLIT + f"""
SELECT {K}, split, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n
FROM date_split GROUP BY ALL"""

_SCALED = _FILLED + f""",
scaled AS (
  SELECT {K}, ds, y,
    min(y) OVER ({_BY}) AS y_min, max(y) OVER ({_BY}) AS y_max FROM filled
)"""

SCALED_PANEL_SQL = "WITH " + _SCALED + f"""
SELECT {K}, ds,
  CASE WHEN y_max - y_min = 0 THEN 0.0 ELSE (y - y_min) / (y_max - y_min) END AS x,
  y_min, y_max
FROM scaled"""

UNSCALED_PANEL_SQL = "WITH " + _SCALED + f"""
SELECT {K}, ds,
  (CASE WHEN y_max - y_min = 0 THEN 0.0 ELSE (y - y_min) / (y_max - y_min) END) * (y_max - y_min) + y_min AS y
FROM scaled"""

CALENDAR_SQL = """
WITH b AS (
  SELECT timezone('UTC', min(time)) AS lo, timezone('UTC', max(time)) AS hi FROM fuel_prices
),
f AS (
  SELECT CASE WHEN lo = date_trunc('month', lo) THEN lo
              ELSE date_trunc('month', lo) + INTERVAL 1 MONTH END AS first, hi FROM b
)
SELECT CAST(m AS DATE) AS ds, CAST(row_number() OVER (ORDER BY m) - 1 AS INTEGER) AS t
FROM (SELECT unnest(generate_series(first, hi, INTERVAL 1 MONTH)) AS m FROM f)"""

_TREND = _FILLED + f""",
lengths AS (
  SELECT *, count(*) OVER ({_BY}) AS n, row_number() OVER ({_BY} ORDER BY ds) - 1 AS t FROM filled
),
ma AS (
  SELECT *,
    CASE WHEN t >= 6 AND t <= n - 7 THEN
      (sum(y) OVER ({_BY} ORDER BY ds ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
       - 0.5 * (lag(y, 6) OVER ({_BY} ORDER BY ds) + lead(y, 6) OVER ({_BY} ORDER BY ds))) / 12.0
    END AS ma
  FROM lengths WHERE n >= 24
),
lines AS (
  SELECT *,
    regr_slope(CASE WHEN t >= 6 AND t < least(18, n - 7) THEN ma END,
               CASE WHEN t >= 6 AND t < least(18, n - 7) THEN CAST(t AS DOUBLE) END) OVER ({_BY}) AS hs,
    regr_intercept(CASE WHEN t >= 6 AND t < least(18, n - 7) THEN ma END,
                   CASE WHEN t >= 6 AND t < least(18, n - 7) THEN CAST(t AS DOUBLE) END) OVER ({_BY}) AS hi,
    regr_slope(CASE WHEN t >= greatest(6, n - 19) AND t < n - 7 THEN ma END,
               CASE WHEN t >= greatest(6, n - 19) AND t < n - 7 THEN CAST(t AS DOUBLE) END) OVER ({_BY}) AS ts,
    regr_intercept(CASE WHEN t >= greatest(6, n - 19) AND t < n - 7 THEN ma END,
                   CASE WHEN t >= greatest(6, n - 19) AND t < n - 7 THEN CAST(t AS DOUBLE) END) OVER ({_BY}) AS ti
  FROM ma
),
trended AS (
  SELECT {K}, ds, y, t, n,
    CASE WHEN t >= 6 AND t <= n - 7 THEN ma
         WHEN t < 6 THEN hi + hs * t
         ELSE ti + ts * t END AS trend
  FROM lines
),
raw AS (
  SELECT {K}, t % 12 AS position, avg(y - trend) AS raw, min(month(ds)) AS month
  FROM trended GROUP BY ALL
),
effects AS (
  SELECT {K}, position, month, raw - avg(raw) OVER ({_BY}) AS effect FROM raw
)"""

TREND_SQL = "WITH " + _TREND + f"\nSELECT {K}, ds, trend FROM trended"

SEASONAL_PROFILE_SQL = "WITH " + _TREND + (
    f"\nSELECT {K}, CAST(position AS INTEGER) AS position, CAST(month AS INTEGER) AS month, effect FROM effects"
)

DECOMPOSITION_SQL = "WITH " + _TREND + f"""
SELECT x.country, x.market, x.product, x.unit, x.ds, x.y AS observed, x.trend, e.effect AS seasonal,
       x.y - x.trend - e.effect AS resid
FROM trended x JOIN effects e
  ON x.country = e.country AND x.market = e.market AND x.product = e.product AND x.unit = e.unit
 AND x.t % 12 = e.position"""

AUTOCORRELATION_SQL = "WITH " + _FILLED + f""",
x AS (
  SELECT {K}, y, row_number() OVER ({_BY} ORDER BY ds) - 1 AS t,
         avg(y) OVER ({_BY}) AS m, count(*) OVER ({_BY}) AS n,
         max(y) OVER ({_BY}) = min(y) OVER ({_BY}) AS const
  FROM filled
),
g AS (
  SELECT a.country, a.market, a.product, a.unit, a.t - b.t AS lag,
         sum((a.y - a.m) * (b.y - a.m)) / any_value(a.n) AS gamma, any_value(a.n) AS n, any_value(a.const) AS const
  FROM x a JOIN x b
    ON a.country = b.country AND a.market = b.market AND a.product = b.product AND a.unit = b.unit
   AND b.t BETWEEN a.t - 50 AND a.t
  GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN NOT const THEN gamma / max(CASE WHEN lag = 0 THEN gamma END) OVER ({_BY}) END AS acf FROM g
)
SELECT {K}, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN lag > 0 AND acf IS NOT NULL THEN
    1.959963984540054 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END)
      OVER ({_BY} ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n)
  END AS band
FROM r"""

BOX_COX_SQL = "WITH " + _FILLED + f""",
positive AS (
  SELECT *, max(CASE WHEN y <= 0 THEN 1 ELSE 0 END) OVER ({_BY}) AS bad FROM filled
)
SELECT {K}, ds, (pow(y, 0.5) - 1.0) / 0.5 AS z FROM positive WHERE bad = 0"""

YEAR_OVER_YEAR_SQL = "WITH " + _FILLED + f"""
SELECT a.country, a.market, a.product, a.unit, a.ds, a.y, b.y AS y_12, a.y / b.y - 1 AS yoy
FROM filled a JOIN filled b
  ON a.country = b.country AND a.market = b.market AND a.product = b.product AND a.unit = b.unit
 AND b.ds = CAST(a.ds - INTERVAL 12 MONTH AS DATE)
WHERE b.y IS NOT NULL AND b.y <> 0"""

PARAM_GRID_SQL = "WITH " + _LOGS + f"""
SELECT s.country, s.market, s.product, s.unit, m.spec_id, m.p, m.d, m.q, m.sp, m.sd, m.sq, m.s, m.trend,
  min(m.spec_id) OVER (PARTITION BY s.country, s.market, s.product, s.unit,
                       m.p, m.d, m.q, m.sp, m.sd, m.sq, m.s, coalesce(m.trend, 'n')) AS same_as
FROM (SELECT DISTINCT {K} FROM logs) s, model_specs m"""

BACKTEST_FOLDS_SQL = "WITH " + _LOGS + f""",
series AS (SELECT {K}, count(*) AS n, min(ds) AS first_ds FROM logs GROUP BY ALL),
folds AS (
  SELECT {K}, n, first_ds, unnest(generate_series(86, n - 1, 12)) AS origin FROM series WHERE n > 86
)
SELECT {K}, CAST((origin - 86) / 12 AS INTEGER) AS fold,
  first_ds AS train_start,
  CAST(first_ds + to_months(CAST(origin - 1 AS INTEGER)) AS DATE) AS train_end,
  CAST(first_ds + to_months(CAST(origin AS INTEGER)) AS DATE) AS test_start,
  CAST(first_ds + to_months(CAST(least(origin + 12, n) - 1 AS INTEGER)) AS DATE) AS test_end,
  CAST(least(origin + 12, n) - origin AS INTEGER) AS n_test
FROM folds"""

EXOGENOUS_JOIN_SQL = "WITH " + _FILLED + f""",
ind AS (
  SELECT CAST(date_trunc('month', ds) AS DATE) AS ds,
    avg(CASE WHEN indicator = 'fx_eur_per_usd' THEN value END) AS fx_eur_per_usd,
    avg(CASE WHEN indicator = 'crack_spread_light' THEN value END) AS crack_spread_light,
    avg(CASE WHEN indicator = 'activity_index_global' THEN value END) AS activity_index_global
  FROM macro_indicators
  WHERE indicator IN ('fx_eur_per_usd', 'crack_spread_light', 'activity_index_global')
    AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1
)
SELECT f.country, f.market, f.product, f.unit, f.ds, f.y, i.fx_eur_per_usd, i.crack_spread_light,
       i.activity_index_global
FROM filled f LEFT JOIN ind i USING (ds)"""

_CONVERTED = _PANEL + f""",
converted AS (
  SELECT {K}, ds, y FROM panel
  UNION ALL
  SELECT country, market, 'Light fuel oil (unit/Litre)', unit, ds, y / 1000.0 FROM panel
  WHERE product = 'Light fuel oil (unit/1000 litres)'
)"""

PRICE_SPREADS_SQL = "WITH " + _CONVERTED + """
SELECT a.country, a.market, a.unit, a.ds, a.y AS y_a, b.y AS y_b, a.y - b.y AS spread
FROM converted a JOIN converted b
  ON a.country = b.country AND a.market = b.market AND a.unit = b.unit AND a.ds = b.ds
WHERE a.product = 'Automotive diesel (unit/Litre)' AND b.product = 'Light fuel oil (unit/Litre)'
  AND a.y IS NOT NULL AND b.y IS NOT NULL"""

SHOCK_IMPACT_SQL = "WITH " + _RETURNS + """,
tagged AS (
  SELECT s.shock_id, r.country, r.market, r.product, r.unit, r.dy,
         r.ds <= coalesce(s.end_ds, DATE '9999-12-31') AND CAST(r.ds + INTERVAL 1 MONTH AS DATE) > s.start_ds AS inside
  FROM returns r JOIN price_shocks s ON s.scope IS NULL OR s.scope = r.country
)
SELECT shock_id, product,
  count(DISTINCT (country, market, product, unit)) AS n_series,
  count(*) FILTER (WHERE inside) AS n_inside,
  count(*) FILTER (WHERE NOT inside) AS n_outside,
  avg(dy) FILTER (WHERE inside) AS mean_inside,
  avg(dy) FILTER (WHERE NOT inside) AS mean_outside,
  CASE WHEN count(*) FILTER (WHERE inside) >= 2 THEN stddev_samp(dy) FILTER (WHERE inside) END AS sd_inside,
  CASE WHEN count(*) FILTER (WHERE NOT inside) >= 2 THEN stddev_samp(dy) FILTER (WHERE NOT inside) END AS sd_outside
FROM tagged GROUP BY ALL"""

COUNTRY_INDEX_SQL = "WITH " + _PANEL + """
SELECT country, product, unit, ds, count(DISTINCT market) AS n_markets, avg(y) AS mean_y,
       min(y) AS min_y, max(y) AS max_y
FROM panel WHERE y IS NOT NULL GROUP BY ALL"""

REGIONAL_SUMMARY_SQL = "WITH " + _PANEL + """
SELECT p.country, CASE WHEN m.market IS NULL THEN 'unlisted' ELSE coalesce(m.region, 'unknown') END AS region,
       p.product, p.unit, p.ds, count(DISTINCT p.market) AS n_markets, avg(p.y) AS mean_y
FROM panel p LEFT JOIN fuel_markets m ON p.market = m.market
WHERE p.y IS NOT NULL GROUP BY ALL"""

WIDE_PRICES_SQL = "WITH " + _COUNTING + """
SELECT market, ds,
  avg(CASE WHEN product = 'Gasoline (unit/Litre)' THEN value END) AS gasoline,
  avg(CASE WHEN product = 'Automotive diesel (unit/Litre)' THEN value END) AS diesel,
  avg(CASE WHEN product = 'Light fuel oil (unit/1000 litres)' THEN value END) AS light_fuel_oil,
  avg(CASE WHEN product = 'Heavy fuel oil (unit/tonne)' THEN value END) AS heavy_fuel_oil,
  avg(CASE WHEN product = 'Autogas LPG (unit/Litre)' THEN value END) AS lpg
FROM counting
WHERE country = 'Varesia' AND unit = 'USD'
  AND product IN ('Gasoline (unit/Litre)', 'Automotive diesel (unit/Litre)', 'Light fuel oil (unit/1000 litres)',
                  'Heavy fuel oil (unit/tonne)', 'Autogas LPG (unit/Litre)')
GROUP BY ALL"""

SERIES_HEALTH_SQL = """
WITH rows AS (
  SELECT trim(country) AS country, market, trim(product) AS product, unit,
         timezone('UTC', time) AS ts, value
  FROM fuel_prices
),
tagged AS (
  SELECT *, ts IS NOT NULL AND ts = date_trunc('month', ts) AS on_grid,
         value IS NOT NULL AND NOT isnan(value) AS good
  FROM rows
),
agg AS (
  SELECT country, market, product, unit,
    min(CASE WHEN on_grid AND good THEN CAST(ts AS DATE) END) AS first_ds,
    max(CASE WHEN on_grid AND good THEN CAST(ts AS DATE) END) AS last_ds,
    count(DISTINCT CASE WHEN on_grid AND good THEN CAST(ts AS DATE) END) AS n_obs,
    count(*) FILTER (WHERE ts IS NOT NULL AND NOT on_grid) AS n_offgrid,
    count(*) FILTER (WHERE NOT good) AS n_bad_value,
    count(*) FILTER (WHERE value <= 0) AS n_nonpositive
  FROM tagged GROUP BY ALL
),
ext AS (
  SELECT *, CASE WHEN first_ds IS NULL THEN 0
            ELSE (year(last_ds) - year(first_ds)) * 12 + month(last_ds) - month(first_ds) + 1 END AS n_expected
  FROM agg
)
SELECT country, market, product, unit, first_ds, last_ds, n_obs, CAST(n_expected AS BIGINT) AS n_expected,
  CAST(n_expected - n_obs AS BIGINT) AS n_missing,
  CASE WHEN n_expected = 0 THEN NULL ELSE (n_expected - n_obs) / n_expected END AS missing_share,
  (n_expected - n_obs = 0 AND n_obs > 0) AS complete,
  n_offgrid, n_bad_value, n_nonpositive
FROM ext"""

REVISION_AUDIT_SQL = """
WITH base AS (
  SELECT sheet, count(*) AS n_rows,
    count(DISTINCT (country, market, product, unit, time, value, published_at, sheet, note)) AS n_distinct,
    count(*) FILTER (WHERE time IS NOT NULL AND published_at > time + INTERVAL 90 DAY) AS n_late,
    count(*) FILTER (WHERE time IS NULL OR value IS NULL OR isnan(value)) AS n_unusable
  FROM fuel_prices GROUP BY sheet
),
versions AS (
  SELECT sheet, count(*) FILTER (WHERE v >= 2) AS n_revised FROM (
    SELECT sheet, trim(country), market, trim(product), unit, time, count(DISTINCT published_at) AS v
    FROM fuel_prices WHERE time IS NOT NULL GROUP BY ALL
  ) GROUP BY sheet
)
SELECT b.sheet, b.n_rows, b.n_rows - b.n_distinct AS n_repeats, coalesce(v.n_revised, 0) AS n_revised,
       b.n_late, b.n_unusable
FROM base b LEFT JOIN versions v USING (sheet)"""

CLEAN_PRICES_SQL = """
SELECT DISTINCT trim(country) AS country, market, trim(product) AS product, unit, time, value, published_at, sheet
FROM fuel_prices
WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value > 0"""

LATEST_READINGS_SQL = """
WITH counting AS (
  SELECT trim(country) AS country, market, trim(product) AS product, unit,
         CAST(timezone('UTC', time) AS DATE) AS ds, value, published_at
  FROM fuel_prices
  WHERE time IS NOT NULL AND timezone('UTC', time) = date_trunc('month', timezone('UTC', time))
    AND value IS NOT NULL AND NOT isnan(value) AND value > 0
),
latest AS (
  SELECT country, market, product, unit, ds, max(published_at) AS published_at,
         count(DISTINCT published_at) AS n_versions
  FROM counting GROUP BY ALL
)
SELECT l.country, l.market, l.product, l.unit, l.ds, avg(c.value) AS y, l.published_at, l.n_versions
FROM latest l JOIN counting c
  ON c.country = l.country AND c.market = l.market AND c.product = l.product AND c.unit = l.unit
 AND c.ds = l.ds AND c.published_at = l.published_at
GROUP BY l.country, l.market, l.product, l.unit, l.ds, l.published_at, l.n_versions"""


def _quotes(where: str) -> str:
    return f"""latest AS (
  SELECT symbol, ts, max(fetched_at) AS f FROM market_quotes
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) {where} GROUP BY ALL
),
daily AS (
  SELECT q.symbol, q.ts, avg(q.adj_close) AS adj_close
  FROM market_quotes q JOIN latest l ON q.symbol = l.symbol AND q.ts = l.ts AND q.fetched_at = l.f
  WHERE q.adj_close IS NOT NULL AND NOT isnan(q.adj_close)
  GROUP BY ALL
)"""


SCANNED_QUOTES_SQL = "WITH " + _quotes("") + "\nSELECT symbol, ts, adj_close FROM daily"


def _monthly(where: str) -> str:
    return _quotes(where) + """,
quote_monthly AS (
  SELECT symbol, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS ds,
         arg_max(adj_close, ts) AS adj_close, count(DISTINCT ts) AS n_days
  FROM daily GROUP BY ALL
)"""


MONTHLY_CLOSE_SQL = "WITH " + _monthly("") + "\nSELECT symbol, ds, adj_close, n_days FROM quote_monthly"

ALL_MONTHLY_CLOSES_SQL = "WITH " + _monthly("") + "\nSELECT symbol, ds, adj_close, n_days FROM quote_monthly"

_FILLED_GRID = """,
quote_bounds AS (SELECT symbol, min(ds) AS lo, max(ds) AS hi FROM quote_monthly GROUP BY symbol),
quote_grid AS (
  SELECT symbol, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ds
  FROM quote_bounds
),
g AS (
  SELECT quote_grid.symbol, quote_grid.ds, m.adj_close AS v,
         row_number() OVER (PARTITION BY quote_grid.symbol ORDER BY quote_grid.ds) - 1 AS t
  FROM quote_grid LEFT JOIN quote_monthly m USING (symbol, ds)
),
k AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS)
      OVER (PARTITION BY symbol ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(v IGNORE NULLS)
      OVER (PARTITION BY symbol ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS)
      OVER (PARTITION BY symbol ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(v IGNORE NULLS)
      OVER (PARTITION BY symbol ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g
),
filled_quotes AS (
  SELECT symbol, ds,
    CASE WHEN v IS NOT NULL THEN v WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
         ELSE pv + (nv - pv) * (t - pt) / (nt - pt) END AS adj_close,
    v IS NULL AS filled
  FROM k
)"""
_FILLED_QUOTES = _monthly("") + _FILLED_GRID

FILLED_QUOTE_MONTHS_SQL = "WITH " + _FILLED_QUOTES + "\nSELECT symbol, ds, adj_close, filled FROM filled_quotes"

QUOTE_HEALTH_SQL = """
WITH base AS (
  SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows, count(DISTINCT ts) AS n_days,
    count(DISTINCT (symbol, ts, close, adj_close, volume, fetched_at)) AS n_distinct,
    count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS n_null_adj,
    count(*) FILTER (WHERE close < 0) AS n_negative,
    count(DISTINCT date_trunc('month', timezone('UTC', ts))) AS n_months
  FROM market_quotes GROUP BY symbol
),
corr AS (
  SELECT symbol, count(*) FILTER (WHERE v >= 2) AS n_corrected FROM (
    SELECT symbol, ts, count(DISTINCT adj_close) AS v FROM market_quotes
    WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY ALL
  ) GROUP BY symbol
)
SELECT b.symbol, b.first_ts, b.last_ts, b.n_rows, b.n_days, b.n_rows - b.n_distinct AS n_repeats,
  coalesce(c.n_corrected, 0) AS n_corrected, b.n_null_adj, b.n_negative,
  (year(timezone('UTC', b.last_ts)) - year(timezone('UTC', b.first_ts))) * 12
    + month(timezone('UTC', b.last_ts)) - month(timezone('UTC', b.first_ts)) + 1 - b.n_months AS n_missing_months
FROM base b LEFT JOIN corr c USING (symbol)"""

LEAD_LAG_CORRELATION_SQL = "WITH " + _RETURNS + "," + _monthly("AND symbol = 'BRN00001.F'") + _FILLED_GRID + """,
qret AS (
  SELECT ds, CASE WHEN adj_close > 0 AND prev > 0 THEN ln(adj_close / prev) END AS ret FROM (
    SELECT ds, adj_close, lag(adj_close) OVER (ORDER BY ds) AS prev FROM filled_quotes
  )
),
lags AS (SELECT unnest(range(0, 7)) AS lag),
pairs AS (
  SELECT r.country, r.market, r.product, r.unit, l.lag, r.dy, q.ret
  FROM returns r CROSS JOIN lags l
  LEFT JOIN qret q ON q.ds = CAST(r.ds - to_months(CAST(l.lag AS INTEGER)) AS DATE) AND q.ret IS NOT NULL
  WHERE r.dy IS NOT NULL
)
SELECT country, market, product, unit, CAST(lag AS INTEGER) AS lag, count(ret) AS n,
  CASE WHEN count(ret) >= 3 AND var_pop(dy) FILTER (WHERE ret IS NOT NULL) > 0 AND var_pop(ret) > 0
       THEN corr(dy, ret) END AS corr
FROM pairs GROUP BY ALL"""

#: Price rows per market against the register.
RECONCILED_MARKETS_SQL = r"""
SELECT coalesce(p.market, m.market) AS market, m.market IS NOT NULL AS listed, count(p.market) AS n_rows,
    CASE WHEN m.market IS NOT NULL THEN count(*) FILTER (
        regexp_replace(p.country, '^\s+|\s+$', '', 'g') <> regexp_replace(m.country, '^\s+|\s+$', '', 'g')) END AS n_wrong_country,
    CASE WHEN m.market IS NOT NULL THEN count(*) FILTER (date_trunc('month', p.time) < date_trunc('month', m.opened_on)) END AS n_before_opening,
    CASE WHEN m.market IS NOT NULL THEN count(*) FILTER (date_trunc('month', p.time) > date_trunc('month', m.closed_on)) END AS n_after_closing
FROM fuel_prices p FULL JOIN fuel_markets m ON p.market = m.market
GROUP BY coalesce(p.market, m.market), m.market
"""

#: The futures symbol whose returns are closest to those of each price series.
CHOSEN_HEDGES_SQL = "WITH " + _RETURNS + "," + _FILLED_QUOTES + """,
qret AS (
  SELECT * FROM (
    SELECT symbol, ds, CASE WHEN adj_close > 0 AND prev > 0 THEN ln(adj_close / prev) END AS ret FROM (
      SELECT *, lag(adj_close) OVER (PARTITION BY symbol ORDER BY ds) AS prev FROM filled_quotes
    )
  ) WHERE ret IS NOT NULL
),
cuts AS (
  SELECT country, market, product, unit, max(ds) - INTERVAL 12 MONTH AS cut FROM returns GROUP BY ALL
),
choosing AS (
  SELECT r.country, r.market, r.product, r.unit, q.symbol, count(*) AS n, corr(dy, ret) ^ 2 AS fit, regr_slope(dy, ret) AS ratio
  FROM returns r JOIN cuts c USING (country, market, product, unit) JOIN qret q USING (ds)
  WHERE ds <= cut GROUP BY ALL
  HAVING count(*) >= 24 AND max(ds) = any_value(cut) AND min(dy) < max(dy) AND min(ret) < max(ret)
),
best AS (
  SELECT * FROM choosing
  QUALIFY row_number() OVER (PARTITION BY country, market, product, unit ORDER BY round(fit, 9) DESC, symbol) = 1
),
tests AS (
  SELECT b.country, b.market, b.product, b.unit, count(*) AS n,
    CASE WHEN count(*) >= 2 AND min(dy) < max(dy) THEN 1 - var_pop(dy - ratio * ret) / var_pop(dy) END AS reduction
  FROM best b JOIN cuts c USING (country, market, product, unit)
  JOIN returns r USING (country, market, product, unit) JOIN qret q ON q.symbol = b.symbol AND q.ds = r.ds
  WHERE r.ds > cut GROUP BY ALL
)
SELECT c.country, c.market, c.product, c.unit, b.symbol, coalesce(b.n, 0) AS n_shared, b.ratio, b.fit,
  coalesce(t.n, 0) AS n_test, t.reduction
FROM cuts c LEFT JOIN best b USING (country, market, product, unit) LEFT JOIN tests t USING (country, market, product, unit)"""
