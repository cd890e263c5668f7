"""DuckDB SQL equivalents of ``skyvet.queries.detection``, using a recursive CTE for tree traversal."""

from skyvet.queries.evaluation_sql import (
    LOG_LOSS,
    SPOOFED_F1,
    WEIGHTED_F1,
    adaptive_threshold_ctes,
    confusion_counts_sql,
)
from skyvet.queries.features_sql import (
    REMAINING_FEATURE_VALUES,
    SCORING_FEATURE_NAMES,
    SCORING_FEATURE_VALUES,
    TRAINING_FEATURE_VALUES,
    UPLOADED_FEATURE_VALUES,
)
from skyvet.queries.logs_sql import CLEAN_SCORING_LOG, UPLOADED_EPOCHS

_MODEL_CTES = """
loaded AS (
    SELECT * FROM fold_models AS m
    WHERE fold BETWEEN 0 AND 4 AND fold = (SELECT count(*) FROM fold_models AS other
                                           WHERE other.detector_id = m.detector_id
                                             AND other.fold >= 0 AND other.fold < m.fold)),
usable AS (
    SELECT detector_id, coalesce(threshold, 0.5) AS threshold, model_count,
           row_number() OVER (ORDER BY saved_at DESC, detector_id DESC) = 1 AS is_current
    FROM detectors JOIN (SELECT detector_id, count(*)::INT AS model_count FROM loaded GROUP BY 1) USING (detector_id)),
nodes AS (
    SELECT tree_nodes.*, detector_id, is_current, feature_names[nullif(feature_index, -1) + 1] AS feature
    FROM tree_nodes JOIN loaded USING (model_id) JOIN usable USING (detector_id)),
expected AS (
    SELECT detector_id, is_current, unnest(feature_names) AS feature,
           (generate_subscripts(feature_names, 1) - 1)::INT AS feature_index
    FROM loaded JOIN usable USING (detector_id) WHERE fold = 0)
"""


def _walk(feature_values_sql: str, detector_filter: str) -> str:
    """Build the CTEs that traverse the selected detectors' trees, producing node ``visits`` and ``scores``."""
    return f"""
{_MODEL_CTES},
feature_values AS MATERIALIZED ({feature_values_sql}),
epochs AS (SELECT DISTINCT * EXCLUDE (feature, v) FROM feature_values),
walk AS (
    SELECT receiver_id, epoch_time, model_id, tree_no, node_no FROM epochs JOIN nodes ON node_no = 0 AND {detector_filter}
    UNION ALL
    SELECT receiver_id, epoch_time, model_id, tree_no,
           CASE WHEN coalesce(v, 0) < node_value THEN left_node ELSE right_node END
    FROM walk JOIN nodes USING (model_id, tree_no, node_no)
    LEFT JOIN feature_values USING (receiver_id, epoch_time, feature) WHERE left_node != -1),
visits AS (SELECT * FROM walk JOIN nodes USING (model_id, tree_no, node_no)),
by_model AS (
    SELECT receiver_id, epoch_time, model_id, sum(node_value) AS leaves FROM visits WHERE left_node = -1 GROUP BY ALL),
scores AS (
    SELECT detector_id, receiver_id, epoch_time, avg(q) AS p, min(q) AS p_min, max(q) AS p_max
    FROM (SELECT *, 1 / (1 + exp(-(base_margin + leaves))) AS q FROM by_model JOIN loaded USING (model_id))
    GROUP BY ALL)
"""


_CURRENT_SCORES = _walk(SCORING_FEATURE_VALUES, "is_current")
_RAW_EPOCHS = "SELECT DISTINCT receiver_id, epoch_time FROM scoring_log WHERE epoch_time IS NOT NULL"
_BATCH = "SELECT detector_id, p, threshold AS stored_threshold FROM scores JOIN usable USING (detector_id)"
_PREDICTION_CTES = f"""
{_CURRENT_SCORES}, {adaptive_threshold_ctes(_BATCH, "detector_id")},
predictions AS (
    SELECT *, coalesce(p > threshold, false)::INT AS spoofed, coalesce(p, 0) AS confidence
    FROM (SELECT receiver_id, epoch_time, p, (SELECT threshold FROM chosen) AS threshold
          FROM ({_RAW_EPOCHS}) LEFT JOIN scores USING (receiver_id, epoch_time)))
"""

DETECTOR_OVERVIEW = f"""
WITH {_MODEL_CTES}
SELECT detector_id, coalesce(model_count, 0) AS model_count, model_count IS NOT NULL AS usable,
       (SELECT count(DISTINCT (model_id, tree_no)) FROM nodes WHERE nodes.detector_id = d.detector_id) AS tree_count,
       (SELECT count(*)::INT FROM expected WHERE expected.detector_id = d.detector_id) AS feature_count,
       coalesce(d.threshold, 0.5) AS threshold, coalesce(is_current, false) AS is_current
FROM detectors AS d LEFT JOIN usable USING (detector_id)
"""

STORED_TOP_FEATURES = f"""
WITH {_MODEL_CTES},
gains AS (SELECT detector_id, model_id, feature, avg(gain) AS gain FROM nodes WHERE left_node != -1 GROUP BY ALL)
SELECT detector_id, row_number() OVER (PARTITION BY detector_id ORDER BY importance DESC, feature)::INT AS place,
       feature, importance, models_using
FROM (SELECT detector_id, feature, sum(gain) / any_value(model_count) AS importance, count(*)::INT AS models_using
      FROM gains JOIN usable USING (detector_id) GROUP BY ALL)
QUALIFY place <= 20
"""

FEATURE_ALIGNMENT_REPORT = f"""
WITH {_MODEL_CTES},
offered AS (SELECT detector_id, unnest({SCORING_FEATURE_NAMES}) AS feature, true AS in_log FROM usable),
used AS (SELECT detector_id, feature, count(*) AS uses FROM nodes WHERE left_node != -1 GROUP BY ALL)
SELECT detector_id, feature,
       CASE WHEN feature_index IS NULL THEN 'extra' WHEN in_log THEN 'matched' ELSE 'missing' END AS status,
       feature_index, coalesce(uses, 0) AS splits
FROM (SELECT * FROM expected FULL JOIN offered USING (detector_id, feature)) LEFT JOIN used USING (detector_id, feature)
"""

ALIGNED_FEATURES = f"""
WITH {_MODEL_CTES}, feature_values AS MATERIALIZED ({SCORING_FEATURE_VALUES})
SELECT receiver_id, epoch_time, list(coalesce(v, 0) ORDER BY feature_index) AS features
FROM (SELECT DISTINCT receiver_id, epoch_time FROM feature_values) JOIN expected ON is_current
LEFT JOIN feature_values USING (receiver_id, epoch_time, feature) GROUP BY ALL
"""

ENSEMBLE_SCORES = f"""
WITH RECURSIVE {_CURRENT_SCORES}
SELECT receiver_id, epoch_time, p, p_min, p_max, model_count FROM scores JOIN usable USING (detector_id)
"""

PREDICTIONS = f"WITH RECURSIVE {_PREDICTION_CTES} SELECT receiver_id, epoch_time, spoofed, confidence FROM predictions"

PREDICTIONS_AT_STORED_THRESHOLD = f"""
WITH RECURSIVE {_CURRENT_SCORES}
SELECT receiver_id, epoch_time, coalesce(p > threshold, false)::INT AS spoofed, coalesce(p, 0) AS confidence
FROM ({_RAW_EPOCHS}) LEFT JOIN scores USING (receiver_id, epoch_time) LEFT JOIN usable USING (detector_id)
"""

UPLOAD_PREDICTIONS = f"""
WITH RECURSIVE {_walk(UPLOADED_FEATURE_VALUES, "is_current")}, {adaptive_threshold_ctes(_BATCH, "detector_id")}
SELECT receiver_id, epoch_time, coalesce(p > threshold, false)::INT AS spoofed, coalesce(p, 0) AS confidence
FROM ({UPLOADED_EPOCHS}) LEFT JOIN (scores JOIN chosen USING (detector_id)) USING (receiver_id, epoch_time)
"""

ALARM_SUMMARY = f"""
WITH RECURSIVE {_PREDICTION_CTES}
SELECT receiver_id, count(*) AS epochs, count(*) - count(p) AS unscored_epochs, sum(spoofed)::BIGINT AS flagged_epochs,
       100 * avg(spoofed) AS flagged_percent, max(confidence) AS max_confidence, threshold
FROM predictions GROUP BY receiver_id, threshold
"""

ALARM_EPISODES = f"""
WITH RECURSIVE {_PREDICTION_CTES},
alarms AS MATERIALIZED (
    SELECT *, epoch_time - row_number() OVER (PARTITION BY receiver_id ORDER BY epoch_time) AS run
    FROM predictions WHERE spoofed = 1)
SELECT *, (SELECT count(DISTINCT receiver_id) FROM alarms
           WHERE receiver_id != e.receiver_id AND epoch_time BETWEEN e.start_time AND e.end_time) AS other_receivers
FROM (SELECT receiver_id, min(epoch_time) AS start_time, max(epoch_time) AS end_time, count(*) AS epochs,
             avg(confidence) AS mean_confidence, max(confidence) AS max_confidence
      FROM alarms GROUP BY receiver_id, run) AS e
"""

ALARM_EXPLANATIONS = f"""
WITH RECURSIVE {_PREDICTION_CTES},
gains AS (
    SELECT receiver_id, epoch_time, feature, sum(gain) / any_value(model_count) AS path_gain
    FROM visits JOIN predictions USING (receiver_id, epoch_time) JOIN usable USING (detector_id)
    WHERE spoofed = 1 AND left_node != -1 GROUP BY ALL)
SELECT receiver_id, epoch_time,
       row_number() OVER (PARTITION BY receiver_id, epoch_time ORDER BY path_gain DESC, feature)::INT AS place,
       feature, coalesce(v, 0) AS feature_value, path_gain
FROM gains LEFT JOIN feature_values USING (receiver_id, epoch_time, feature) QUALIFY place <= 3
"""

ALARMS_WITHOUT_EACH_CHANNEL = f"""
WITH left_out AS MATERIALIZED (
    SELECT receiver_id, epoch_time, channel, confidence, receiver_id || '/' || channel AS stand_in,
           (sum(count(*)) OVER (PARTITION BY receiver_id, epoch_time) - count(*))::BIGINT AS remaining_rows
    FROM ({CLEAN_SCORING_LOG}) JOIN ({PREDICTIONS}) AS predicted USING (receiver_id, epoch_time)
    WHERE predicted.spoofed = 1 GROUP BY receiver_id, epoch_time, channel, confidence QUALIFY channel IS NOT NULL)
SELECT receiver_id, epoch_time, channel, confidence, remaining_rows, p AS confidence_without,
       p > (WITH RECURSIVE {_PREDICTION_CTES} SELECT threshold FROM chosen) AS still_flagged
FROM left_out LEFT JOIN (WITH RECURSIVE {_walk(REMAINING_FEATURE_VALUES, "is_current")}
                         SELECT receiver_id AS stand_in, epoch_time, p FROM scores) USING (stand_in, epoch_time)
"""

DETECTOR_BACKTEST = f"""
WITH RECURSIVE {_walk(TRAINING_FEATURE_VALUES, "true")}
SELECT *, {SPOOFED_F1} AS spoofed_f1, {WEIGHTED_F1} AS weighted_f1
FROM (SELECT detector_id, model_count, threshold, {confusion_counts_sql("threshold")}
      FROM scores JOIN epochs USING (receiver_id, epoch_time) RIGHT JOIN usable USING (detector_id) GROUP BY ALL)
"""

DETECTOR_COMPARISON = f"""
WITH RECURSIVE {_walk(SCORING_FEATURE_VALUES, "true")},
judged AS MATERIALIZED (SELECT *, p > threshold AS alarm FROM scores JOIN usable USING (detector_id))
SELECT other.detector_id, receiver_id, count(*) AS epochs, count(*) FILTER (now.alarm AND other.alarm) AS both_alarms,
       count(*) FILTER (now.alarm AND NOT other.alarm) AS current_only,
       count(*) FILTER (other.alarm AND NOT now.alarm) AS other_only, avg(abs(other.p - now.p)) AS mean_abs_difference
FROM judged AS now JOIN judged AS other USING (receiver_id, epoch_time)
WHERE now.is_current AND NOT other.is_current GROUP BY ALL
"""

STORED_LOSS_CURVE = f"""
WITH RECURSIVE {_walk(TRAINING_FEATURE_VALUES, "is_current")},
staged AS (
    SELECT receiver_id, epoch_time, model_id, tree_no,
           sum(node_value) OVER (PARTITION BY receiver_id, epoch_time, model_id ORDER BY tree_no) AS leaves
    FROM visits WHERE left_node = -1
    QUALIFY tree_no % 50 = 0 OR tree_no = max(tree_no) OVER (PARTITION BY receiver_id, epoch_time, model_id))
SELECT fold, tree_no AS round_no, count(*) AS epochs, avg({LOG_LOSS}) AS log_loss
FROM (SELECT *, 1 / (1 + exp(-(base_margin + leaves))) AS p FROM staged JOIN loaded USING (model_id))
JOIN epochs USING (receiver_id, epoch_time) GROUP BY ALL
"""
