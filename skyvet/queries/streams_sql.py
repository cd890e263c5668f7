"""DuckDB SQL reference queries that compute the final results of ``skyvet.queries.streams`` in a single batch."""

from skyvet.queries.evaluation_sql import IS_PROBABILITY
from skyvet.queries.features_sql import (
    ENTROPY,
    PHYSICS,
    ROLLING,
    CROSS_CHANNEL_FORMULAS,
    select_list_sql,
    signal_quality_sql,
    series_features_sql,
)
from skyvet.queries.logs_sql import (
    CLEAN_SCORING_LOG,
    IS_VALID_LINE,
    LINE_KEYS,
    parse_number_sql,
)

RECEIVER_HEALTH = f"""
SELECT receiver_id, arrival // 3600 * 3600 AS hour_start, count(*) AS raw_rows,
       count(*) FILTER (NOT intact) AS dropped_rows, count(*) FILTER (intact AND coalesce(prompt, 0) <= 0) AS idle_rows,
       count(*) FILTER (arrival - epoch_time > 60) AS late_rows
FROM (SELECT *, epoch_us(received_at) // 1000000 AS arrival, {IS_VALID_LINE} AS intact, {parse_number_sql("pc")} AS prompt
      FROM scoring_log)
GROUP BY ALL
"""

_SINGLE_EPOCH_FORMULAS = {
    name: formula
    for name, formula in CROSS_CHANNEL_FORMULAS.items()
    if not name.startswith("doppler_pseudo_residual")
}
SKY_STATISTICS = f"""
SELECT receiver_id, epoch_time, count(*) AS channel_rows, {select_list_sql(_SINGLE_EPOCH_FORMULAS)}
FROM ({signal_quality_sql(CLEAN_SCORING_LOG)}) WHERE epoch_time IS NOT NULL GROUP BY receiver_id, epoch_time
"""

_TRAILING_FORMULAS = PHYSICS | ROLLING | ENTROPY
TRAILING_FEATURES = f"SELECT {LINE_KEYS}, {', '.join(_TRAILING_FORMULAS)} FROM ({series_features_sql(CLEAN_SCORING_LOG, _TRAILING_FORMULAS)})"

HOURLY_SCORES = f"""
SELECT detector_id, floor(epoch_time / 3600)::BIGINT * 3600 AS hour_start, count(*) AS scores, avg(p) AS p_mean,
       max(p) AS p_max, count(*) FILTER (p > coalesce(threshold, 0.5)) AS alarms,
       max(p) < coalesce(any_value(threshold), 0.5) AS all_below
FROM (SELECT DISTINCT * FROM validation_scores WHERE {IS_PROBABILITY}) LEFT JOIN detectors USING (detector_id)
GROUP BY detector_id, hour_start
"""
