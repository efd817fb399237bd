"""DuckDB SQL equivalents of the exact (non-approximate) power load queries."""

WITH_READINGS = r"""
WITH parsed AS (
    SELECT reading_id, zone_id,
        CASE WHEN regexp_full_match(datetime_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND datetime_text >= '0001' THEN try_cast(datetime_text AS TIMESTAMP) END AS ts,
        CASE WHEN isfinite(load_mw) THEN load_mw END AS load_mw
    FROM hourly_load
),
timed AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
ordinary AS (SELECT * FROM timed WHERE load_mw > 19000),
readings AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, ts) AS n_versions
    FROM timed WHERE load_mw IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY zone_id, ts)
)"""

_WITH_BASELINE = f"""{WITH_READINGS},
forecast AS (
    SELECT now.zone_id, now.ts, now.load_mw, avg(past.load_mw) AS prediction, now.load_mw - prediction AS error
    FROM (SELECT *, ts - to_days(unnest([364, 728, 1092])) AS earlier FROM readings) now
    JOIN readings past ON past.zone_id = now.zone_id AND past.ts = now.earlier
    WHERE now.ts >= '2015-01-01'
    GROUP BY now.zone_id, now.ts, now.load_mw
)"""

_SEASON_EXPR = "['Winter', 'Spring', 'Summer', 'Fall'][month(ts) % 12 // 3 + 1]"

ROW_STATUSES = f"""{WITH_READINGS}
SELECT *, CASE WHEN ts IS NULL THEN 'bad_time' WHEN load_mw IS NULL THEN 'bad_load'
    WHEN reading_id IN (SELECT reading_id FROM readings) THEN 'ok' ELSE 'replaced' END AS status
FROM parsed
"""

CALENDAR_TABLE = f"""{WITH_READINGS}
SELECT reading_id, zone_id, ts, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS dayofweek,
    quarter(ts)::INT AS quarter, month(ts)::INT AS month, year(ts)::INT AS year,
    dayofyear(ts)::INT AS dayofyear, day(ts)::INT AS dayofmonth, week(ts)::INT AS weekofyear,
    isodow(ts) > 5 AS is_weekend, day(ts) = 1 AS is_month_start, ts::DATE = last_day(ts) AS is_month_end,
    is_month_start AND month(ts) % 3 = 1 AS is_quarter_start,
    is_month_end AND month(ts) % 3 = 0 AS is_quarter_end,
    is_month_start AND month(ts) = 1 AS is_year_start,
    is_month_end AND month(ts) = 12 AS is_year_end,
    round(sin(2 * pi() * hour(ts) / 24), 9) + 0 AS sin_hour,
    round(cos(2 * pi() * hour(ts) / 24), 9) + 0 AS cos_hour,
    round(sin(2 * pi() * (isodow(ts) - 1) / 7), 9) + 0 AS sin_dayofweek,
    round(cos(2 * pi() * (isodow(ts) - 1) / 7), 9) + 0 AS cos_dayofweek,
    round(sin(2 * pi() * month(ts) / 12), 9) + 0 AS sin_month,
    round(cos(2 * pi() * month(ts) / 12), 9) + 0 AS cos_month,
    dayname(ts) AS day_name, {_SEASON_EXPR} AS season, (month(ts) % 12 // 3)::INT AS season_rank
FROM timed
"""

YEARLY_LAGS = f"""{WITH_READINGS},
newest AS (SELECT zone_id, ts, arg_max(load_mw, reading_id) AS load_mw FROM ordinary GROUP BY ALL)
SELECT now.*, one.load_mw AS lag1, two.load_mw AS lag2, three.load_mw AS lag3
FROM ordinary now
LEFT JOIN newest one ON one.zone_id = now.zone_id AND one.ts = now.ts - INTERVAL 364 DAY
LEFT JOIN newest two ON two.zone_id = now.zone_id AND two.ts = now.ts - INTERVAL 728 DAY
LEFT JOIN newest three ON three.zone_id = now.zone_id AND three.ts = now.ts - INTERVAL 1092 DAY
"""

SMOOTHED_LOAD = f"""{WITH_READINGS}
SELECT *, CASE WHEN count(load_mw) OVER seven = 7 THEN avg(load_mw) OVER seven END AS smooth_mw
FROM timed
WINDOW seven AS (PARTITION BY zone_id ORDER BY ts, reading_id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

LOAD_BETWEEN = f"""{WITH_READINGS}
SELECT * FROM timed WHERE ts > '2010-01-01' AND ts < '2010-08-01'
"""

TRAIN_TEST_ALIGNMENT = f"""{WITH_READINGS}
SELECT zone_id, ts, train.load_mw AS train_mw, test.load_mw AS test_mw
FROM (FROM readings WHERE ts <= '2015-01-01') train
FULL JOIN (FROM readings WHERE ts > '2015-01-01') test USING (zone_id, ts)
"""

TIME_FOLDS = f"""{WITH_READINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts, reading_id) - 1 AS row_pos,
        count(*) OVER (PARTITION BY zone_id) AS n
    FROM ordinary
),
folds AS (
    SELECT *, least(8760, n // 6) AS size, n - (5 - fold) * size AS start
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM numbered)
)
SELECT reading_id, zone_id, ts, row_pos,
    min(fold) FILTER (row_pos >= start AND row_pos < start + size) AS test_fold,
    min(fold) FILTER (row_pos < start - 24) AS first_train_fold
FROM folds GROUP BY ALL HAVING min(start) > 24
"""

ZONE_OVERVIEW = f"""{WITH_READINGS}
SELECT zone_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, min(load_mw) AS min_mw,
    max(load_mw) AS max_mw, first(ts ORDER BY load_mw DESC, ts) AS peak_ts,
    count(*) FILTER (load_mw < 19000) AS n_low, count(*) FILTER (load_mw > 19000) AS n_kept
FROM readings GROUP BY zone_id
"""

OUTAGES = f"""{WITH_READINGS}
SELECT * FROM timed WHERE load_mw < 19000
"""

FIRST_AND_LAST_ROWS = """
SELECT reading_id, zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY reading_id) - 1 AS row_pos,
    count(*) OVER (PARTITION BY zone_id) AS n_rows, datetime_text, load_mw
FROM hourly_load QUALIFY row_pos < 5 OR row_pos >= n_rows - 5
"""

LOAD_BOXPLOT_STATS = f"""{WITH_READINGS},
grouped AS (
    SELECT zone_id, load_mw, unnest(['hour', 'month', 'day_season']) AS group_kind,
        unnest([hour(ts)::VARCHAR, month(ts)::VARCHAR, dayname(ts) || '_' || {_SEASON_EXPR}]) AS group_name
    FROM readings
),
boxes AS (
    SELECT zone_id, group_kind, group_name, count(*) AS n, quantile_cont(load_mw, 0.25) AS q1,
        quantile_cont(load_mw, 0.5) AS median, quantile_cont(load_mw, 0.75) AS q3
    FROM grouped GROUP BY ALL
),
placed AS (
    SELECT *, load_mw BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM grouped JOIN boxes USING (zone_id, group_kind, group_name)
)
SELECT zone_id, group_kind, group_name, n, q1, median, q3, min(load_mw) FILTER (inside) AS whisker_low,
    max(load_mw) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY ALL
"""

BASELINE_ERRORS = f"""{_WITH_BASELINE}
SELECT zone_id, count(*) AS n, avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
    100 * avg(abs(error / nullif(load_mw, 0))) AS mape, count(*) FILTER (load_mw = 0) AS n_zero
FROM forecast GROUP BY zone_id
"""

BEST_AND_WORST_DAYS = f"""{_WITH_BASELINE},
days AS (
    SELECT zone_id, ts::DATE AS load_date, count(*) AS n, round(avg(load_mw), 6) AS mean_load,
        round(avg(prediction), 6) AS mean_prediction, round(avg(error), 6) AS mean_error,
        round(avg(abs(error)), 6) AS mean_abs_error
    FROM forecast GROUP BY ALL
),
listed AS (
    SELECT *, unnest(['over_forecast', 'worst', 'best']) AS list_name,
        unnest([mean_error, -mean_abs_error, mean_abs_error]) AS sort_value
    FROM days
)
SELECT zone_id, list_name,
    row_number() OVER (PARTITION BY zone_id, list_name ORDER BY sort_value, load_date)::INT AS day_rank,
    load_date, n, mean_load, mean_prediction, mean_error, mean_abs_error
FROM listed QUALIFY day_rank <= 10
"""

WORST_DAY_CURVES = f"""{_WITH_BASELINE},
worst AS (
    SELECT zone_id, ts::DATE AS day, round(avg(abs(error)), 6) AS miss FROM forecast GROUP BY zone_id, day
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY miss DESC, day) = 1
)
SELECT zone_id, ts, readings.load_mw AS actual_mw, prediction AS forecast_mw
FROM readings LEFT JOIN forecast USING (zone_id, ts) JOIN worst USING (zone_id) WHERE ts::DATE = day
"""
