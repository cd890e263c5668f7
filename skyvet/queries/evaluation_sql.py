"""DuckDB SQL equivalents of ``skyvet.queries.evaluation``, using a brute-force threshold sweep."""

# Parquet statistics exclude NaN, so DuckDB may optimize away the range predicate. Check for NaN explicitly.
IS_PROBABILITY = "p BETWEEN 0 AND 1 AND NOT isnan(p)"

_VALID_SCORES = f"""
SELECT validation_scores.*, coalesce(threshold, 0.5) AS stored_threshold
FROM validation_scores LEFT JOIN detectors USING (detector_id) WHERE {IS_PROBABILITY}
"""
_LABELLED_SCORES = f"{_VALID_SCORES} AND spoofed IN (0, 1)"

SPOOFED_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
AUTHENTIC_F1 = "coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)"
WEIGHTED_F1 = f"coalesce(({AUTHENTIC_F1} * (tn + fp) + {SPOOFED_F1} * (fn + tp)) / nullif(tn + fp + fn + tp, 0), 0)"
LOG_LOSS = "-ln(greatest(CASE WHEN spoofed = 1 THEN p ELSE 1 - p END, 1e-15))"


def confusion_counts_sql(threshold: str) -> str:
    """Build the aggregate expressions for the four confusion matrix counts."""
    return f"""
count(*) FILTER (spoofed = 0 AND p <= {threshold}) AS tn, count(*) FILTER (spoofed = 0 AND p > {threshold}) AS fp,
count(*) FILTER (spoofed = 1 AND p <= {threshold}) AS fn, count(*) FILTER (spoofed = 1 AND p > {threshold}) AS tp
"""


def adaptive_threshold_ctes(scores_sql: str, keys: str) -> str:
    """Build the CTEs that compute each group's adaptive threshold, exposing ``batch``, ``histogram`` and ``chosen``."""
    return f"""
batch AS MATERIALIZED ({scores_sql}),
ranges AS (
    SELECT {keys}, any_value(stored_threshold) AS stored_threshold, max(p) AS p_max,
           CASE WHEN min(p) = max(p) THEN min(p) - 0.5e0 ELSE min(p) END AS lo,
           CASE WHEN min(p) = max(p) THEN max(p) + 0.5e0 ELSE max(p) END AS hi
    FROM batch GROUP BY {keys}),
bins AS (
    SELECT {keys}, p_max, i::INT AS bin_no, lo + i * ((hi - lo) / 50) AS left_edge,
           CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS right_edge
    FROM (SELECT *, unnest(range(50)) AS i FROM ranges)),
histogram AS (
    SELECT {keys}, p_max, bin_no, left_edge, right_edge,
           count(*) FILTER (p >= left_edge AND (p < right_edge OR bin_no = 49)) AS scores
    FROM bins JOIN batch USING ({keys}) GROUP BY ALL),
valleys AS (
    SELECT {keys}, first(right_edge ORDER BY scores, bin_no) AS valley
    FROM histogram WHERE left_edge >= 0.05e0 AND right_edge <= p_max * 0.8e0 GROUP BY {keys}),
chosen AS (
    SELECT {keys}, stored_threshold, p_max,
           CASE WHEN p_max >= stored_threshold THEN 'unchanged' WHEN valley IS NULL THEN 'half_max'
                ELSE 'valley' END AS branch,
           CASE branch WHEN 'unchanged' THEN stored_threshold WHEN 'valley' THEN valley
                ELSE p_max * 0.5e0 END AS threshold
    FROM ranges LEFT JOIN valleys USING ({keys}))
"""


_CANDIDATES = f"""
SELECT *, 0.05e0 + step * 0.010000000000000002e0 AS threshold
FROM (SELECT *, unnest(range(90))::INT AS step FROM ({_LABELLED_SCORES}))
"""
_SWEEP = f"""
SELECT *, {SPOOFED_F1} AS f1
FROM (SELECT detector_id, step, threshold, {confusion_counts_sql("threshold")} FROM ({_CANDIDATES}) GROUP BY ALL)
"""
_BEST_THRESHOLDS = f"SELECT * FROM ({_SWEEP}) QUALIFY row_number() OVER (PARTITION BY detector_id ORDER BY f1 DESC, step) = 1"

FOLD_WEIGHTED_F1 = f"""
SELECT detector_id, fold, tn + fp AS authentic_support, fn + tp AS spoofed_support,
       {AUTHENTIC_F1} AS authentic_f1, {SPOOFED_F1} AS spoofed_f1, {WEIGHTED_F1} AS weighted_f1
FROM (SELECT detector_id, fold, {confusion_counts_sql("0.5")} FROM ({_LABELLED_SCORES}) GROUP BY ALL)
"""

FOLD_LOG_LOSS = f"""
SELECT detector_id, fold, count(*) AS scores, avg({LOG_LOSS}) AS log_loss,
       avg({LOG_LOSS}) FILTER (spoofed = 0) AS authentic_loss, avg({LOG_LOSS}) FILTER (spoofed = 1) AS spoofed_loss
FROM ({_LABELLED_SCORES}) GROUP BY ALL
"""

THRESHOLD_SWEEP = f"SELECT detector_id, step, threshold, tp, fp, fn, f1 FROM ({_SWEEP})"

TUNED_THRESHOLD = f"SELECT detector_id, step, threshold, f1 FROM ({_BEST_THRESHOLDS})"

HELD_OUT_THRESHOLD_F1 = f"""
WITH by_fold AS (SELECT detector_id, fold, step, threshold, {confusion_counts_sql("threshold")} FROM ({_CANDIDATES}) GROUP BY ALL),
elsewhere AS (
    SELECT own.detector_id, own.fold, own.step, sum(other.tp) AS tp, sum(other.fp) AS fp, sum(other.fn) AS fn
    FROM by_fold AS own LEFT JOIN by_fold AS other
      ON own.detector_id = other.detector_id AND own.step = other.step AND own.fold != other.fold
    GROUP BY ALL),
tuned AS (SELECT detector_id, fold, first(step ORDER BY {SPOOFED_F1} DESC, step) AS step FROM elsewhere GROUP BY ALL)
SELECT detector_id, fold, step, threshold, tp, fp, fn, {SPOOFED_F1} AS f1
FROM by_fold JOIN tuned USING (detector_id, fold, step)
"""

CONFUSION_MATRIX = f"""
SELECT detector_id, 'default' AS setting, 0.5e0 AS threshold, {confusion_counts_sql("0.5")} FROM ({_LABELLED_SCORES}) GROUP BY detector_id
UNION ALL SELECT detector_id, 'tuned', threshold, tn, fp, fn, tp FROM ({_BEST_THRESHOLDS})
"""

CLASSIFICATION_REPORT = f"""
WITH matrices AS (SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy FROM ({CONFUSION_MATRIX})),
classes AS (
    SELECT detector_id, setting, report_line, coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
           coalesce(correct / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
           support, accuracy
    FROM (SELECT *, 'authentic' AS report_line, tn AS correct, tn + fn AS predicted, tn + fp AS support FROM matrices
          UNION ALL SELECT *, 'spoofed', tp, tp + fp, tp + fn FROM matrices))
SELECT * FROM classes
UNION ALL SELECT detector_id, setting, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1),
                 sum(support)::BIGINT, accuracy FROM classes GROUP BY detector_id, setting, accuracy
UNION ALL SELECT detector_id, setting, 'weighted_avg', sum(precision_score * support) / sum(support),
                 sum(recall_score * support) / sum(support), sum(f1 * support) / sum(support),
                 sum(support)::BIGINT, accuracy FROM classes GROUP BY detector_id, setting, accuracy
"""

RANKING_QUALITY = f"""
SELECT detector_id, count(*) FILTER (spoofed = 0) AS authentic_support,
       count(*) FILTER (spoofed = 1) AS spoofed_support,
       (sum(mid_rank) FILTER (spoofed = 1) - spoofed_support * (spoofed_support + 1) / 2)
           / nullif(authentic_support * spoofed_support, 0) AS roc_area,
       avg(share_from_here) FILTER (spoofed = 1) AS average_precision
FROM (SELECT *, rank() OVER (PARTITION BY detector_id ORDER BY p)
                    + (count(*) OVER (PARTITION BY detector_id, p) - 1) / 2 AS mid_rank,
             avg(spoofed) OVER (PARTITION BY detector_id ORDER BY p DESC) AS share_from_here
      FROM ({_LABELLED_SCORES}))
GROUP BY detector_id
"""

SCORE_CALIBRATION = f"""
SELECT detector_id, least(floor(p * 10), 9)::INT AS band, count(*) AS scores, avg(p) AS mean_p,
       avg(spoofed) AS spoofed_share
FROM ({_LABELLED_SCORES}) GROUP BY ALL
"""

RECEIVER_ERROR_REPORT = f"""
SELECT *, fp / nullif(fp + tn, 0) AS false_alarm_rate, fn / nullif(fn + tp, 0) AS miss_rate,
       row_number() OVER (PARTITION BY detector_id ORDER BY fp + fn DESC, receiver_id) AS place
FROM (SELECT detector_id, receiver_id, {confusion_counts_sql("stored_threshold")} FROM ({_LABELLED_SCORES}) GROUP BY ALL)
"""

ATTACK_DETECTION_DELAY = f"""
SELECT detector_id, receiver_id, min(epoch_time) AS start_time, max(epoch_time) AS end_time,
       count(*) FILTER (alarm) AS alarms, alarms > 0 AS caught, min(epoch_time) FILTER (alarm) - start_time AS delay_s
FROM (SELECT *, {IS_PROBABILITY} AND p > coalesce(threshold, 0.5) AS alarm,
             epoch_time - row_number() OVER (PARTITION BY detector_id, receiver_id ORDER BY epoch_time) AS run
      FROM (SELECT DISTINCT * FROM validation_scores WHERE spoofed = 1) LEFT JOIN detectors USING (detector_id))
GROUP BY detector_id, receiver_id, run
"""

SCORE_SUMMARY = f"""
SELECT detector_id, count(*) AS scores, min(p) AS p_min, avg(p) AS p_mean, quantile_cont(p, 0.5) AS p_median,
       quantile_cont(p, 0.9) AS p_90, quantile_cont(p, 0.99) AS p_99, max(p) AS p_max
FROM ({_VALID_SCORES}) GROUP BY detector_id
"""

SCORE_EXCEEDANCE = f"""
SELECT detector_id, cutoff_no, cutoff, count(*) FILTER (p > cutoff) AS scores_above,
       100 * scores_above / count(*) AS percent_above
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS cutoff_no,
             unnest([0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0, stored_threshold]) AS cutoff FROM ({_VALID_SCORES}))
GROUP BY detector_id, cutoff_no, cutoff
"""

SCORE_HISTOGRAM = f"WITH {adaptive_threshold_ctes(_VALID_SCORES, 'detector_id')} SELECT * EXCLUDE (p_max) FROM histogram"

ADAPTIVE_THRESHOLD = f"""
WITH {adaptive_threshold_ctes(_VALID_SCORES, "detector_id")}
SELECT chosen.*, count(*) FILTER (p > threshold) AS flagged FROM chosen JOIN batch USING (detector_id) GROUP BY ALL
"""

RECEIVER_ADAPTIVE_ALARMS = f"""
WITH {adaptive_threshold_ctes(f"SELECT DISTINCT * FROM ({_VALID_SCORES})", "detector_id, receiver_id")}
SELECT detector_id, receiver_id, epoch_time, branch, threshold, (p > threshold)::INT AS flagged,
       p > threshold AND branch != 'unchanged' AS forced
FROM batch JOIN chosen USING (detector_id, receiver_id)
"""
