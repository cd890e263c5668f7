"""DuckDB SQL reference queries for ``skyvet.queries.logs``, plus parsing helpers used by the other SQL modules.

No code is shared with the Spark implementation, so a bug in either one shows up as a result mismatch.
"""

READING_COLUMNS = "prn carrier_doppler_hz pseudorange_m rx_time tow carrier_phase ec lc pc pip pqp tcd cn0".split()
LINE_KEYS = "line_id, receiver_id, epoch_time, channel"

_NUMBER_PATTERN = r"[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)[ \t]*"


def is_number_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is a numeric string, including infinity."""
    return f"coalesce(regexp_full_match({expr}, '{_NUMBER_PATTERN}'), false)"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is finite and to null otherwise."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double, yielding null for invalid or non-finite values."""
    cast_expr = f"try_cast(trim({expr}, ' ' || chr(9)) AS DOUBLE)"
    return f"CASE WHEN {is_number_sql(expr)} THEN {finite_or_null_sql(cast_expr)} END"


IS_VALID_LINE = (
    f"({is_number_sql('pseudorange_m')} AND {is_number_sql('carrier_doppler_hz')})"
)
PARSED_READINGS = ", ".join(
    f"{parse_number_sql(name)} AS {name}" for name in READING_COLUMNS
)

CLEAN_TRACKING_LOG = f"SELECT {LINE_KEYS}, {PARSED_READINGS}, spoofed FROM training_log WHERE {IS_VALID_LINE}"

CLEAN_SCORING_LOG = f"""
SELECT {LINE_KEYS}, {PARSED_READINGS}, {parse_number_sql("agc_db")} AS agc_db, NULL::INT AS spoofed FROM scoring_log WHERE {IS_VALID_LINE}
"""

CLEANING_REPORT = f"""
SELECT receiver_id, count(*) AS raw_rows, count(*) FILTER (intact) AS clean_rows, raw_rows - clean_rows AS dropped_rows,
       count(DISTINCT epoch_time) AS raw_epochs, count(DISTINCT epoch_time) FILTER (intact) AS clean_epochs,
       raw_epochs - clean_epochs AS lost_epochs, dropped_rows / raw_rows AS dropped_share
FROM (SELECT receiver_id, epoch_time, {IS_VALID_LINE} AS intact FROM training_log)
GROUP BY receiver_id
"""

COLUMN_QUALITY_PROFILE = "UNION ALL".join(
    f"""
SELECT '{table}' AS log_name, '{column}' AS reading, count(*) FILTER (cell IS NULL) AS null_values,
       count(cell) FILTER (NOT is_number) AS bad_values, count(*) FILTER (is_number AND v IS NULL) AS infinite_values,
       count(v) AS finite_values, count(*) FILTER (v = 0) AS zero_values, min(v) AS min_value, max(v) AS max_value
FROM (SELECT {column} AS cell, {is_number_sql(column)} AS is_number, {parse_number_sql(column)} AS v FROM {table})
"""
    for table, columns in (
        ("training_log", READING_COLUMNS),
        ("scoring_log", [*READING_COLUMNS, "agc_db"]),
    )
    for column in columns
)

DELIVERY_AUDIT = f"""
WITH keyed AS (SELECT * FROM training_log WHERE epoch_time IS NOT NULL AND channel IS NOT NULL),
slots AS (
    SELECT receiver_id, count(*) AS versions
    FROM (SELECT DISTINCT receiver_id, epoch_time, channel, {", ".join(READING_COLUMNS)}, spoofed FROM keyed)
    GROUP BY receiver_id, epoch_time, channel),
by_slot AS (SELECT receiver_id, count(*) AS slots, count(*) FILTER (versions > 1) AS conflicts FROM slots GROUP BY 1),
by_line AS (
    SELECT receiver_id, count(*) AS lines, count(*) FILTER (first_later < received_at) AS overtaken,
           max(epoch_us(received_at) // 1000000 - epoch_time) AS max_delay_s
    FROM (SELECT *, min(received_at) OVER (PARTITION BY receiver_id, channel ORDER BY epoch_time
                                           RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first_later FROM keyed)
    GROUP BY 1)
SELECT receiver_id, raw_rows, raw_rows - coalesce(lines, 0) AS unkeyed_rows, coalesce(lines - slots, 0) AS surplus_rows,
       coalesce(conflicts, 0) AS conflicting_slots, coalesce(overtaken, 0) AS out_of_order_rows, max_delay_s
FROM (SELECT receiver_id, count(*) AS raw_rows FROM training_log GROUP BY 1)
LEFT JOIN by_slot USING (receiver_id) LEFT JOIN by_line USING (receiver_id)
"""

EPOCH_LABELS = f"""
SELECT receiver_id, epoch_time, count(*) AS channel_rows, count(*) FILTER (label = 1) AS spoofed_rows,
       count(*) FILTER (label IS NULL) AS unlabelled_rows, (spoofed_rows > 0)::INT AS spoofed,
       spoofed_rows > 0 AND count(*) FILTER (label = 0) > 0 AS mixed
FROM (SELECT receiver_id, epoch_time, spoofed AS label FROM training_log WHERE {IS_VALID_LINE} AND epoch_time IS NOT NULL)
GROUP BY receiver_id, epoch_time
"""

TRACKING_ARCS = f"""
WITH marked AS (
    SELECT *, coalesce(prn != lag(prn) OVER w OR epoch_time - lag(epoch_time) OVER w > 1, true) AS begins
    FROM ({CLEAN_TRACKING_LOG}) WHERE epoch_time IS NOT NULL AND channel IS NOT NULL AND prn IS NOT NULL
    WINDOW w AS (PARTITION BY receiver_id, channel ORDER BY epoch_time, line_id))
SELECT min(line_id) FILTER (begins) AS first_line_id, receiver_id, channel, min(prn) AS prn,
       min(epoch_time) AS start_time, max(epoch_time) AS end_time, count(*) AS arc_rows, avg(cn0) AS cn0_mean
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY receiver_id, channel ORDER BY epoch_time, line_id) AS arc
      FROM marked)
GROUP BY receiver_id, channel, arc
"""

_REQUIRED_COLUMNS = ["time", "channel", *READING_COLUMNS[1:]]
_KNOWN_COLUMNS = ["time", "channel", *READING_COLUMNS, "spoofed"]
_FIELDS = ", ".join(
    f"""fields[list_position(header, '{name}')] AS "{name}" """
    for name in _KNOWN_COLUMNS
)

_UPLOADED_LINES = f"""
texts AS (
    SELECT upload_id, receiver_id, csv_text, count(*) AS deliveries,
           string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM log_uploads GROUP BY upload_id, receiver_id, csv_text),
headed AS (SELECT *, [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS header FROM texts),
files AS (
    SELECT *, CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
                   WHEN list_has_all(header, {_REQUIRED_COLUMNS}) THEN 'ok' ELSE 'missing_columns' END AS status
    FROM headed),
data_lines AS (
    SELECT upload_id, receiver_id, status, line_no, len(fields) > len(header) AS overlong, {_FIELDS}
    FROM (SELECT *, string_split(line, ',') AS fields
          FROM (SELECT upload_id, receiver_id, status, header, unnest(lines) AS line,
                       generate_subscripts(lines, 1) AS line_no FROM files))
    WHERE line_no > 1 AND line != '')
"""

ACCEPTED_UPLOAD_ROWS = f"""
WITH {_UPLOADED_LINES}
SELECT upload_id, line_no::INT AS line_no, receiver_id,
       CASE WHEN regexp_full_match("time", '[0-9]{{1,18}}') THEN "time"::BIGINT END AS epoch_time,
       nullif(channel, '') AS channel, {PARSED_READINGS},
       CASE WHEN spoofed IN ('0', '1') THEN spoofed::INT END AS spoofed
FROM data_lines WHERE status = 'ok' AND NOT overlong AND {IS_VALID_LINE}
"""

UPLOADED_EPOCHS = f"""
WITH {_UPLOADED_LINES}
SELECT DISTINCT receiver_id, "time"::BIGINT AS epoch_time
FROM data_lines WHERE status = 'ok' AND NOT overlong AND regexp_full_match("time", '[0-9]{{1,18}}')
"""

UPLOAD_VALIDATION_REPORT = f"""
WITH {_UPLOADED_LINES},
counts AS (
    SELECT upload_id, count(*) AS total, count(*) FILTER (status = 'ok' AND overlong) AS too_long,
           count(*) FILTER (status = 'ok' AND NOT overlong AND NOT {IS_VALID_LINE}) AS corrupt,
           count(*) FILTER (status = 'ok' AND NOT overlong AND {IS_VALID_LINE}) AS accepted
    FROM data_lines GROUP BY upload_id),
compared AS (
    SELECT *, [name FOR name IN {_REQUIRED_COLUMNS} IF status != 'empty' AND NOT list_contains(header, name)] AS missing,
           [name FOR name IN header IF name != '' AND NOT list_contains({_KNOWN_COLUMNS}, name)] AS extra
    FROM files)
SELECT upload_id, deliveries, status, coalesce(array_to_string(list_sort(missing), ','), '') AS missing_names,
       coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_names,
       coalesce(total, 0) AS data_lines, coalesce(too_long, 0) AS overlong_lines,
       coalesce(corrupt, 0) AS corrupt_lines, coalesce(accepted, 0) AS accepted_lines
FROM compared LEFT JOIN counts USING (upload_id)
"""
