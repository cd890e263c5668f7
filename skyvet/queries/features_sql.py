"""DuckDB SQL equivalents of ``skyvet.queries.features``, using a single window partition per series."""

from skyvet.queries.logs_sql import (
    ACCEPTED_UPLOAD_ROWS,
    CLEAN_SCORING_LOG,
    CLEAN_TRACKING_LOG,
    IS_VALID_LINE,
    LINE_KEYS,
    READING_COLUMNS,
    finite_or_null_sql,
)

_SIGNALS = (
    "cn0 carrier_doppler_hz carrier_phase pc delta_metric ratio_metric qsqm".split()
)
_CORRELATORS = ("pc", "ec", "lc")

# Daubechies-8 high-pass filter.
_WAVELET_TAPS = """
-0.054415842243104 0.312871590914299 -0.675630736297289 0.585354683654206
0.015829105256349 -0.284015542961546 -0.000472484573914 0.128747426620479
0.017369301001807 -0.044088253930794 -0.013981027917398 0.008746094047406
0.004870352993452 -0.000391740373377 -0.000675449406451 -0.000117476784125
""".split()


def _entropy_sql(frame: str) -> str:
    index = "(2 * k + 1 - j)"
    reflected_index = f"CASE WHEN {index} < 0 THEN -1 - {index} WHEN {index} > 15 THEN 31 - {index} ELSE {index} END"
    taps = f"[{', '.join(tap + 'e0' for tap in _WAVELET_TAPS)}]"
    weights = f"[abs(list_sum([{taps}[j + 1] * {frame}[1 + {reflected_index}] FOR j IN range(16)])) + 1e-9 FOR k IN range(15)]"
    entropy = f"[-list_sum([a / list_sum(ws) * log2(a / list_sum(ws)) FOR a IN ws]) FOR ws IN [{weights}]][1]"
    return f"CASE WHEN list_count({frame}) = 16 AND list_distinct({frame}) != [0e0] THEN {entropy} ELSE 0 END"


def _window_frame_sql(size: int) -> str:
    return f"OVER (series ROWS {size - 1} PRECEDING)"


QUALITY = {
    "delta_metric": "(ec - lc) / nullif(2 * pc + 1e-9, 0)",
    "ratio_metric": "(ec + lc) / nullif(2 * pc + 1e-9, 0)",
    "qsqm": "pqp / nullif(pip + 1e-9, 0)",
    "pip_pqp_ratio": "pip / nullif(pqp + 1e-9, 0)",
    "tow_rx_diff": "tow - rx_time",
    "is_active": "CASE WHEN pc > 0 THEN 1 ELSE 0 END",
    "pc_reconstructed": "sqrt(pip * pip + pqp * pqp)",
    "pc_residual": "pc - sqrt(pip * pip + pqp * pqp)",
}

_RANGE_RATE = "coalesce(pseudorange_m - lag(pseudorange_m) OVER series, 0)"
_PHASE_RATE = "carrier_phase - carrier_phase_1"
PHYSICS = {
    "doppler_rate": "coalesce(carrier_doppler_hz - carrier_doppler_hz_1, 0)",
    "pseudorange_rate": _RANGE_RATE,
    "carrier_phase_acc": f"coalesce({_PHASE_RATE} - lag({_PHASE_RATE}) OVER series, 0)",
    "tcd_deviation": f"tcd - avg(tcd) {_window_frame_sql(10)}",
    "doppler_pseudo_residual": f"{_RANGE_RATE} + carrier_doppler_hz * 0.1903e0",
}

ROLLING = {
    f"{c}_rollmean{n}": f"avg({c}) {_window_frame_sql(n)}"
    for c in _SIGNALS
    for n in (5, 20)
} | {
    f"{c}_rollstd{n}": f"coalesce(stddev_samp({c}) {_window_frame_sql(n)}, 0)"
    for c in _SIGNALS
    for n in (5, 20)
}

LAGS = {
    f"{c}_diff{k}": f"coalesce({c} - {c}_{k}, 0)" for k in (1, 3) for c in _SIGNALS
} | {
    f"{c}_lag{k}": f"first_value({c}_{k} IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    for k in (1, 3)
    for c in _SIGNALS
}

ENTROPY = {f"{c}_spectral_entropy": _entropy_sql(f"{c}_frame") for c in _CORRELATORS}

_AGGREGATE_TEMPLATES = {
    "sum": "coalesce(sum({0}), 0)",
    "mean": "avg({0})",
    "std": "stddev_samp({0})",
    "max": "max({0})",
    "min": "min({0})",
    "range": "max({0}) - min({0})",
}
_CROSS_CHANNEL_NAMES = """
is_active_sum cn0_std cn0_mean cn0_max cn0_min cn0_range
carrier_doppler_hz_std carrier_doppler_hz_mean carrier_doppler_hz_range
delta_metric_max delta_metric_std delta_metric_mean ratio_metric_max ratio_metric_std qsqm_max qsqm_mean
tow_rx_diff_std tow_rx_diff_mean pc_residual_std pc_residual_mean
doppler_pseudo_residual_std doppler_pseudo_residual_mean doppler_pseudo_residual_range pc_max pc_sum
""".split()
CROSS_CHANNEL_FORMULAS = {
    name: _AGGREGATE_TEMPLATES[name.rpartition("_")[2]].format(name.rpartition("_")[0])
    for name in _CROSS_CHANNEL_NAMES
} | {
    "is_active_sum": "sum(is_active)::BIGINT",
    "doppler_pseudo_residual_range": "avg(abs(doppler_pseudo_residual))",
}

_SERIES_FORMULAS = ENTROPY | PHYSICS | ROLLING | LAGS
_INPUTS = [
    *(name for name in READING_COLUMNS if name not in ("prn", "rx_time", "tow")),
    *QUALITY,
    *_SERIES_FORMULAS,
    *CROSS_CHANNEL_FORMULAS,
]
TRAINING_FEATURE_NAMES = sorted(
    f"{name}_{stat}" for name in _INPUTS for stat in ("mean", "std", "max", "min")
)
SCORING_FEATURE_NAMES = sorted(
    [*TRAINING_FEATURE_NAMES, "agc_db_mean", "agc_db_std", "agc_db_max", "agc_db_min"]
)

_ALL_LINES = "SELECT * FROM derived"

# Leave-one-channel-out: for each row in left_out, select the epoch's other lines under a synthetic receiver ID.
_REMAINING_LINES = """
SELECT derived.* REPLACE (stand_in AS receiver_id) FROM derived JOIN left_out USING (receiver_id, epoch_time)
WHERE derived.channel IS DISTINCT FROM left_out.channel
"""


def select_list_sql(formulas: dict[str, str]) -> str:
    """Build a SELECT list from a mapping of column aliases to SQL expressions."""
    return ", ".join(f"{formula} AS {name}" for name, formula in formulas.items())


def signal_quality_sql(clean_log_sql: str) -> str:
    """Build a query that adds signal-quality metrics to the cleaned lines."""
    return f"SELECT *, {select_list_sql({name: finite_or_null_sql(formula) for name, formula in QUALITY.items()})} FROM ({clean_log_sql})"


def series_features_sql(clean_log_sql: str, formulas: dict[str, str]) -> str:
    """Build a query that adds signal-quality metrics and the given per-series window features to the cleaned lines."""
    helper_exprs = {
        f"{c}_{k}": f"lag({c}, {k}) OVER series" for c in _SIGNALS for k in (1, 3)
    }
    helper_exprs |= {
        f"{c}_frame": f"list({c}) {_window_frame_sql(16)}" for c in _CORRELATORS
    }
    feature_exprs = {
        name: f"CASE WHEN channel IS NOT NULL THEN {formula} END"
        for name, formula in formulas.items()
    }
    window = "WINDOW series AS (PARTITION BY receiver_id, channel ORDER BY epoch_time NULLS LAST, line_id)"
    return f"SELECT *, {select_list_sql(feature_exprs)} FROM (SELECT *, {select_list_sql(helper_exprs)} FROM ({signal_quality_sql(clean_log_sql)}) {window}) {window}"


def _cross_channel_ctes(
    clean_log_sql: str, formulas: dict[str, str], lines_sql: str = _ALL_LINES
) -> str:
    return f"""
derived AS ({series_features_sql(clean_log_sql, formulas)}),
lines AS MATERIALIZED ({lines_sql}),
sky AS (SELECT receiver_id, epoch_time, {select_list_sql(CROSS_CHANNEL_FORMULAS)}, (count(*) FILTER (spoofed = 1) > 0)::INT AS label
        FROM lines WHERE epoch_time IS NOT NULL GROUP BY receiver_id, epoch_time)
"""


def _epoch_features_sql(
    clean_log_sql: str, feature_names: list[str], lines_sql: str = _ALL_LINES
) -> str:
    name_parts = [name.rpartition("_") for name in feature_names]
    feature_exprs = ", ".join(
        f"coalesce({_AGGREGATE_TEMPLATES[stat].format(column)}, 0)::DOUBLE"
        for column, _, stat in name_parts
    )
    return f"""
WITH {_cross_channel_ctes(clean_log_sql, _SERIES_FORMULAS, lines_sql)}
SELECT receiver_id, epoch_time, [{feature_exprs}] AS features, max(label) AS spoofed
FROM lines JOIN sky USING (receiver_id, epoch_time) GROUP BY receiver_id, epoch_time
"""


def _feature_values_sql(
    clean_log_sql: str, feature_names: list[str], lines_sql: str = _ALL_LINES
) -> str:
    return f"""
SELECT * EXCLUDE (features), unnest({feature_names}) AS feature, unnest(features) AS v
FROM ({_epoch_features_sql(clean_log_sql, feature_names, lines_sql)})
"""


def _line_features_sql(formulas: dict[str, str]) -> str:
    return f"SELECT {LINE_KEYS}, {', '.join(formulas)} FROM ({series_features_sql(CLEAN_TRACKING_LOG, formulas)})"


_PHYSICS_CROSS_CHANNEL_CTES = _cross_channel_ctes(CLEAN_TRACKING_LOG, PHYSICS)

SIGNAL_QUALITY = f"SELECT {LINE_KEYS}, {', '.join(QUALITY)} FROM ({signal_quality_sql(CLEAN_TRACKING_LOG)})"
PHYSICS_RESIDUALS = _line_features_sql(PHYSICS)
ROLLING_STATISTICS = _line_features_sql(ROLLING)
LAG_FEATURES = _line_features_sql(LAGS)
WAVELET_ENTROPY = _line_features_sql(ENTROPY)
CROSS_CHANNEL_STATS = (
    f"WITH {_PHYSICS_CROSS_CHANNEL_CTES} SELECT * EXCLUDE (label) FROM sky"
)

ACTIVE_CHANNEL_STATS = f"""
SELECT receiver_id, epoch_time, count(*) FILTER (pc > 0) AS active_rows, count(*) - active_rows AS idle_rows,
       count(DISTINCT prn) FILTER (pc > 0) AS satellites, avg(cn0) FILTER (pc > 0) AS cn0_mean,
       stddev_samp(cn0) FILTER (pc > 0) AS cn0_std, max(cn0) FILTER (pc > 0) - min(cn0) FILTER (pc > 0) AS cn0_range,
       stddev_samp(carrier_doppler_hz) FILTER (pc > 0) AS carrier_doppler_hz_std,
       max(carrier_doppler_hz) FILTER (pc > 0) - min(carrier_doppler_hz) FILTER (pc > 0) AS carrier_doppler_hz_range
FROM ({CLEAN_TRACKING_LOG}) WHERE epoch_time IS NOT NULL GROUP BY receiver_id, epoch_time
"""

_DEVIATIONS = ", ".join(
    f"{c} - {c}_mean AS {c}_offset, CASE WHEN {c}_std >= 1e-6 THEN {c}_offset / {c}_std END AS {c}_z"
    for c in ("cn0", "delta_metric", "doppler_pseudo_residual")
)
CHANNEL_SKY_DEVIATION = f"""
WITH {_PHYSICS_CROSS_CHANNEL_CTES}
SELECT {LINE_KEYS}, is_active_sum, {_DEVIATIONS} FROM lines LEFT JOIN sky USING (receiver_id, epoch_time)
"""

RANGE_DOPPLER_DISAGREEMENT = f"""
WITH {_PHYSICS_CROSS_CHANNEL_CTES}
SELECT receiver_id, epoch_time, is_active_sum, cn0_std, doppler_pseudo_residual_range, label AS spoofed
FROM sky ORDER BY doppler_pseudo_residual_range DESC NULLS LAST, receiver_id, epoch_time
"""

CHANNEL_FEATURES = f"""
WITH {_cross_channel_ctes(CLEAN_TRACKING_LOG, _SERIES_FORMULAS)}
SELECT {LINE_KEYS}, {", ".join([*READING_COLUMNS, "spoofed", *ENTROPY, *QUALITY, *PHYSICS])},
       [{", ".join(sorted(ROLLING))}] AS rolling_values, [{", ".join(sorted(LAGS))}] AS lag_values,
       [{", ".join(sorted(CROSS_CHANNEL_FORMULAS))}] AS cross_channel_values
FROM lines LEFT JOIN sky USING (receiver_id, epoch_time)
"""

TRAINING_FEATURES = _epoch_features_sql(CLEAN_TRACKING_LOG, TRAINING_FEATURE_NAMES)
SCORING_FEATURES = f"SELECT * EXCLUDE (spoofed) FROM ({_epoch_features_sql(CLEAN_SCORING_LOG, SCORING_FEATURE_NAMES)})"

TRAINING_FEATURE_VALUES = _feature_values_sql(
    CLEAN_TRACKING_LOG, TRAINING_FEATURE_NAMES
)
SCORING_FEATURE_VALUES = _feature_values_sql(CLEAN_SCORING_LOG, SCORING_FEATURE_NAMES)
REMAINING_FEATURE_VALUES = _feature_values_sql(
    CLEAN_SCORING_LOG, SCORING_FEATURE_NAMES, _REMAINING_LINES
)
_UPLOADED_LOG = (
    f"SELECT [upload_id, line_no] AS line_id, * FROM ({ACCEPTED_UPLOAD_ROWS})"
)
UPLOADED_FEATURE_VALUES = _feature_values_sql(_UPLOADED_LOG, TRAINING_FEATURE_NAMES)

REFRESHED_FEATURES = f"""
SELECT * FROM ({TRAINING_FEATURES}) JOIN (
    SELECT receiver_id, epoch_time, CASE WHEN min(received_at) < TIMESTAMP '2025-03-23' THEN 0
                                         WHEN min(received_at) < TIMESTAMP '2025-03-30' THEN 1 ELSE 2 END AS first_batch
    FROM training_log WHERE {IS_VALID_LINE} GROUP BY receiver_id, epoch_time) USING (receiver_id, epoch_time)
"""

FEATURE_CLASS_CONTRAST = f"""
SELECT feature, quantile_cont(v, 0.5) FILTER (spoofed = 0) AS authentic_median,
       quantile_cont(v, 0.5) FILTER (spoofed = 1) AS spoofed_median,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS spread,
       CASE WHEN spread >= 1e-6 THEN (spoofed_median - authentic_median) / spread END AS contrast
FROM ({TRAINING_FEATURE_VALUES}) GROUP BY feature
"""

# Use Kahan summation (favg) because large differences of opposite sign cancel in these means.
FEATURE_DRIFT = f"""
SELECT feature, train_mean, train_std, scoring_mean, scoring_std,
       CASE WHEN train_std >= 1e-6 THEN (scoring_mean - train_mean) / train_std END AS mean_shift
FROM (SELECT feature, favg(v) AS train_mean, stddev_samp(v) AS train_std FROM ({TRAINING_FEATURE_VALUES}) GROUP BY 1)
FULL JOIN (SELECT feature, favg(v) AS scoring_mean, stddev_samp(v) AS scoring_std
           FROM ({SCORING_FEATURE_VALUES}) GROUP BY 1) USING (feature)
"""

SATELLITE_SIGNAL_PROFILE = f"""
WITH {_PHYSICS_CROSS_CHANNEL_CTES}
SELECT prn::INT AS prn, label AS spoofed, count(*) AS channel_rows, count(DISTINCT receiver_id) AS receivers,
       avg(cn0) AS cn0_mean, median(ratio_metric) AS ratio_median,
       median(abs(doppler_pseudo_residual)) AS abs_residual_median
FROM lines JOIN sky USING (receiver_id, epoch_time)
WHERE pc > 0 AND prn = floor(prn) AND prn BETWEEN 1 AND 32 GROUP BY 1, 2
"""

ATTACK_EPISODES = f"""
WITH {_PHYSICS_CROSS_CHANNEL_CTES}
SELECT receiver_id, min(epoch_time) AS start_time, max(epoch_time) AS end_time, count(*) AS epochs,
       avg(cn0_std) AS mean_cn0_std, max(ratio_metric_max) AS peak_ratio_metric,
       max(doppler_pseudo_residual_range) AS peak_residual
FROM (SELECT *, epoch_time - row_number() OVER (PARTITION BY receiver_id ORDER BY epoch_time) AS run
      FROM sky WHERE label = 1)
GROUP BY receiver_id, run
"""
