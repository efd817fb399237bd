"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from foldline.plans.load.sql import WITH_READINGS
from foldline.plans.reviews.sql import WITH_SCORES

CURRENT_SERIES = f"""{WITH_READINGS}
SELECT zone_id, ts, reading_id, load_mw, n_versions FROM readings
"""

HOURLY_PROFILE_ERRORS = f"""{WITH_READINGS},
profile AS (
    SELECT zone_id, hour(ts) AS hour, avg(load_mw) AS prediction
    FROM readings WHERE ts < '2015-01-01' GROUP BY ALL
)
SELECT readings.zone_id, ts::DATE AS load_date, count(*) AS n, avg(load_mw) AS mean_load,
    avg(prediction) AS mean_prediction, avg(load_mw - prediction) AS mean_error,
    avg(abs(load_mw - prediction)) AS mean_abs_error
FROM readings JOIN profile ON profile.zone_id = readings.zone_id AND profile.hour = hour(ts)
WHERE ts >= '2015-01-01' GROUP BY ALL
"""

PRODUCT_SENTIMENT = f"""{WITH_SCORES}
SELECT product_id, count(*) AS n_reviews, count(error) AS n_failed, avg(lex_compound) AS mean_compound,
    avg(model_pos) AS mean_model_pos, avg(score) AS mean_score
FROM scored WHERE product_id IS NOT NULL GROUP BY product_id
"""
