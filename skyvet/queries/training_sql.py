"""DuckDB SQL reference queries for the exact results of ``skyvet.queries.training``. Model fitting is not covered."""

from skyvet.queries.logs_sql import EPOCH_LABELS, IS_VALID_LINE

CLASS_DISTRIBUTION = f"""
SELECT spoofed, count(*) AS epochs, count(*) / sum(count(*)) OVER () AS epoch_share FROM ({EPOCH_LABELS}) GROUP BY 1
"""

_RANKED_CTE = f"""
ranked AS (
    SELECT *, len([j FOR j IN range(1, 20) IF time_rank > j * ((n - 1) / 20e0) + 1])::INT AS block_no
    FROM (SELECT receiver_id, epoch_time, spoofed, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY epoch_time, receiver_id) AS time_rank FROM ({EPOCH_LABELS})))
"""


def _add_to_fold_sql(fold_counts: str, increment: str, fold: str) -> str:
    return f"[{fold_counts}[i + 1] + CASE WHEN i = {fold} THEN {increment} ELSE 0 END FOR i IN range(5)]"


def _fold_imbalance_sql(label: str) -> str:
    return f"list_stddev_pop({_add_to_fold_sql(label, label + '_epochs', 'f')}) / nullif({label}_total, 0)"


_FOLD_CTES = f"""
{_RANKED_CTE},
blocks AS (
    SELECT block_no, min(epoch_time) AS start_time, max(epoch_time) AS end_time,
           count(*) FILTER (spoofed = 0) AS authentic_epochs, count(*) FILTER (spoofed = 1) AS spoofed_epochs
    FROM ranked GROUP BY block_no),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY abs(authentic_epochs - spoofed_epochs) DESC, block_no) AS turn,
           sum(authentic_epochs) OVER () AS authentic_total, sum(spoofed_epochs) OVER () AS spoofed_total
    FROM blocks),
dealt(turns, dealt_block, fold, authentic, spoofed) AS (
    SELECT 0::BIGINT, NULL::INT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[], [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT turn, block_no, choice, {_add_to_fold_sql("authentic", "authentic_epochs", "choice")},
           {_add_to_fold_sql("spoofed", "spoofed_epochs", "choice")}
    FROM (SELECT *, list_min([[authentic[f + 1] + spoofed[f + 1], f] FOR f IN range(5)
                              IF costs[f + 1] <= list_min(costs) + 1e-8 + 1e-5 * list_min(costs)])[2]::INT AS choice
          FROM (SELECT *, [list_avg([{_fold_imbalance_sql("authentic")}, {_fold_imbalance_sql("spoofed")}]) FOR f IN range(5)] AS costs
                FROM dealt JOIN queue ON turn = turns + 1))),
folds AS (SELECT blocks.*, fold FROM blocks JOIN dealt ON block_no = dealt_block)
"""

TEMPORAL_BLOCKS = f"WITH {_RANKED_CTE} SELECT receiver_id, epoch_time, time_rank, block_no FROM ranked"

STRATIFIED_BLOCK_FOLDS = f"WITH RECURSIVE {_FOLD_CTES} SELECT * FROM folds"

FOLD_CLASS_WEIGHTS = f"""
WITH RECURSIVE {_FOLD_CTES}
SELECT f::INT AS fold, coalesce(sum(authentic_epochs) FILTER (fold = f), 0)::BIGINT AS validation_authentic,
       coalesce(sum(spoofed_epochs) FILTER (fold = f), 0)::BIGINT AS validation_spoofed,
       coalesce(sum(authentic_epochs) FILTER (fold != f), 0)::BIGINT AS train_authentic,
       coalesce(sum(spoofed_epochs) FILTER (fold != f), 0)::BIGINT AS train_spoofed,
       train_authentic / nullif(train_spoofed, 0) AS positive_weight
FROM range(5) AS all_folds(f) LEFT JOIN folds ON true GROUP BY f
"""

FOLD_BOUNDARY_LEAKAGE = f"""
WITH RECURSIVE {_FOLD_CTES},
epochs AS (SELECT receiver_id, epoch_time, fold FROM ranked JOIN folds USING (block_no)),
windows AS (
    SELECT receiver_id, epoch_time, fold,
           list(fold) OVER (PARTITION BY receiver_id, channel ORDER BY epoch_time, line_id
                            ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS earlier
    FROM training_log JOIN epochs USING (receiver_id, epoch_time) WHERE {IS_VALID_LINE} AND channel IS NOT NULL),
exposures AS (SELECT DISTINCT * FROM (SELECT receiver_id, epoch_time, fold, unnest(earlier) AS seen FROM windows))
SELECT f::INT AS fold, train_epochs, exposed_epochs,
       coalesce(exposed_epochs / nullif(train_epochs, 0), 0) AS exposed_share
FROM (SELECT f, (SELECT count(*) FROM epochs WHERE fold != f) AS train_epochs,
             (SELECT count(*) FROM exposures WHERE seen = f AND fold != f) AS exposed_epochs
      FROM range(5) AS all_folds(f))
"""
