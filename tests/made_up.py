"""Synthetic test tables. None of the data comes from a real receiver, and the malformed values are intentional."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyvet.queries.features_sql import SCORING_FEATURE_NAMES
from skyvet.schema import READING_COLUMNS

START_TIME = 1_742_000_000

EDGE_CASE_READINGS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "12,5",
    "ch0",
    " 7.5\t",
    "+.5",
    "5.",
    "1e",
]

_LINE_FIELDS = [
    ("line_id", pa.int64()),
    ("receiver_id", pa.int64()),
    ("epoch_time", pa.int64()),
    ("channel", pa.string()),
    *((name, pa.string()) for name in READING_COLUMNS),
]
_ARRIVAL = ("received_at", pa.timestamp("us"))

TABLE_SCHEMAS = {
    "training_log": [*_LINE_FIELDS, ("spoofed", pa.int32()), _ARRIVAL],
    "scoring_log": [*_LINE_FIELDS, ("agc_db", pa.string()), _ARRIVAL],
    "log_uploads": [
        ("upload_id", pa.int64()),
        ("receiver_id", pa.int64()),
        ("file_name", pa.string()),
        _ARRIVAL,
        ("csv_text", pa.string()),
    ],
    "validation_scores": [
        *((name, pa.int64()) for name in ("detector_id", "receiver_id", "epoch_time")),
        ("fold", pa.int32()),
        ("spoofed", pa.int32()),
        ("p", pa.float64()),
    ],
    "detectors": [
        ("detector_id", pa.int64()),
        ("saved_at", pa.timestamp("us")),
        ("threshold", pa.float64()),
    ],
    "fold_models": [
        ("model_id", pa.int64()),
        ("detector_id", pa.int64()),
        ("fold", pa.int32()),
        ("base_margin", pa.float64()),
        ("feature_names", pa.list_(pa.string())),
    ],
    "tree_nodes": [
        ("model_id", pa.int64()),
        *(
            (name, pa.int32())
            for name in (
                "tree_no",
                "node_no",
                "left_node",
                "right_node",
                "feature_index",
            )
        ),
        ("node_value", pa.float64()),
        ("gain", pa.float64()),
    ],
}


def table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dict or tuple rows, using the schema of table ``name``."""
    schema = pa.schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def to_naive_datetime(seconds: float) -> datetime:
    """Convert a Unix timestamp to a timezone-naive datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_series_rows(**columns: list) -> list[dict]:
    """Build one time series with a row per second. Readings default to 1 unless overridden in ``columns``."""
    rows = []
    for i, values in enumerate(zip(*columns.values())):
        row = {
            "line_id": i,
            "receiver_id": 1,
            "epoch_time": i,
            "channel": "ch0",
            "spoofed": 0,
        }
        row |= {
            "received_at": to_naive_datetime(i),
            **dict.fromkeys(READING_COLUMNS, 1),
            **dict(zip(columns, values)),
        }
        rows.append(
            row
            | {
                name: None if row[name] is None else str(row[name])
                for name in READING_COLUMNS
            }
        )
    return rows


def _generate_readings(
    rng: random.Random, channel_index: int, step: int, is_spoofed: bool
) -> dict[str, str]:
    doppler = 700 * (channel_index - 1) + rng.gauss(0, 3)
    prompt = 1500 + rng.gauss(0, 40)
    quadrature = rng.gauss(260 if is_spoofed else 0, 60)
    readings = {
        "prn": 3 * channel_index + 1 + step // 37,
        "carrier_doppler_hz": doppler,
        "pseudorange_m": 2.2e7
        - 0.1903 * 700 * (channel_index - 1) * step
        + rng.gauss(0, 2),
        "rx_time": step,
        "tow": step - 0.07 + rng.gauss(0, 0.002),
        "carrier_phase": -doppler * step,
        "ec": prompt * rng.gauss(0.95 if is_spoofed else 0.85, 0.03),
        "lc": prompt * rng.gauss(0.85, 0.03),
        "pc": prompt,
        "pip": math.sqrt(prompt**2 - quadrature**2),
        "pqp": quadrature,
        "tcd": rng.gauss(0, 4),
        "cn0": rng.gauss(47 if is_spoofed else 38 + 3 * channel_index, 1),
    }
    return {name: f"{value:.3f}" for name, value in readings.items()}


def make_edge_case_log(seed: int, receivers: int = 6, steps: int = 70) -> list[dict]:
    """Generate a log with detectable attacks, gaps, idle periods, malformed, duplicate and late rows, and one skewed epoch."""
    rng, rows = random.Random(seed), []
    for receiver_id in range(1, receivers + 1):
        epoch_time = START_TIME + 3 * receiver_id
        for step in range(steps * (3 if receiver_id == 1 else 1)):
            epoch_time += rng.choice([1] * 16 + [2, 400, 200_000]) if step > 25 else 1
            is_spoofed = (step + receiver_id) % 17 < 4
            for channel_index in range(3):
                row = {
                    "receiver_id": receiver_id,
                    "epoch_time": epoch_time,
                    "channel": f"ch{channel_index}",
                    "spoofed": int(is_spoofed),
                }
                copy_count = (
                    40
                    if (receiver_id, step) == (2, 30)
                    else rng.choice([1] * 20 + [0, 2])
                )
                for _ in range(copy_count):
                    rows.append(
                        _maybe_corrupt_line(
                            rng,
                            row
                            | _generate_readings(rng, channel_index, step, is_spoofed),
                            channel_index,
                            step,
                        )
                    )
    rows.append(rows[20] | {"receiver_id": 98})
    rows.append(rows[20] | {"receiver_id": 99, "pseudorange_m": "lost"})
    rng.shuffle(rows)
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _maybe_corrupt_line(
    rng: random.Random, row: dict, channel_index: int, step: int
) -> dict:
    row["received_at"] = to_naive_datetime(
        row["epoch_time"] + rng.choice([0.4] * 12 + [60.9, 61, 900_000, 2_000_000])
    )
    row["agc_db"] = rng.choice([f"{rng.gauss(25, 1):.2f}", None, "high"])
    if channel_index == 2 and 40 <= step < 60:
        row |= dict.fromkeys(set(READING_COLUMNS) - {"rx_time"}, "0")
    if channel_index == 1 and (8 <= step < 55 or 65 <= step < 68 or step > 190):
        row["cn0"] = None
    if step in (0, 33):
        row |= dict.fromkeys(READING_COLUMNS, row["channel"])
    for name in READING_COLUMNS:
        if rng.random() < 0.01:
            row[name] = rng.choice(EDGE_CASE_READINGS)
    overrides = [
        {"epoch_time": None},
        {"channel": None},
        {"channel": " CH0"},
        {"spoofed": None},
        {"pip": "-1e-9"},
    ]
    return row | rng.choice(overrides) if rng.random() < 0.08 else row


def make_edge_case_scores() -> list[tuple]:
    """Generate overlapping, quantized, constant, narrow-range and single-row score sets, with gaps and duplicates."""
    rng, rows = random.Random(5), []
    score_transforms = {
        1: lambda p: p,
        2: lambda p: int(p * 100) / 100,
        3: lambda p: 0.305,
        4: lambda p: p / 2.5,
        5: lambda p: p / 25,
        6: lambda p: min(p, 0.5),
    }
    for detector_id, transform in score_transforms.items():
        for receiver_id in range(1, 5):
            for epoch_time in range(86_400 - 40, 86_400 + 40 * receiver_id):
                label = int(
                    detector_id != 5 and (epoch_time + 3 * receiver_id) % 25 < 9
                )
                p = transform(min(max(rng.gauss(0.3 + 0.35 * label, 0.22), 0.0), 1.0))
                invalid_pairs = [
                    (None, p),
                    (label, None),
                    (label, math.nan),
                    (label, 1.5),
                ]
                row = (
                    detector_id,
                    receiver_id,
                    epoch_time,
                    epoch_time % 5 % detector_id,
                    *rng.choice([(label, p)] * 30 + invalid_pairs),
                )
                rows += [row] * rng.choice([1] * 9 + [0, 3])
    return [*rows, (7, 1, 0, 2, 1, 0.9)]


def make_edge_case_detectors() -> dict[str, list]:
    """Generate detectors with missing and out-of-range folds, tied timestamps, single-leaf trees and an unknown feature."""
    rng = random.Random(11)
    thresholds = {1: 0.52, 2: 0.4, 3: 0.52, 4: 0.62, 5: None, 6: None, 7: 0.9}
    folds_by_detector = {
        1: [0, 1, 2, 3, 4, 5],
        2: [0, 1, 3],
        3: [0, 1, 2],
        4: [1, 2],
        5: [-1, 0],
    }
    split_values = {
        "delta_metric_mean": 0.0213,
        "cn0_std": 2.3417,
        "qsqm_max": 0.1013,
        "agc_db_max": 25.013,
        "unknown": 0.0,
    }
    models, nodes = [], []
    for detector_id, folds in folds_by_detector.items():
        feature_names = [
            *rng.sample(sorted(set(SCORING_FEATURE_NAMES) - set(split_values)), 20),
            *split_values,
        ]
        rng.shuffle(feature_names)
        for fold in folds:
            model_id = 100 * detector_id + fold
            models.append(
                (model_id, detector_id, fold, rng.gauss(0, 0.1), feature_names)
            )
            for tree_no in range(53 if detector_id == 3 else 4):
                split_count = rng.choice([0, 1, 2, 5, 7])
                for node_no in range(2 * split_count + 1):
                    feature = rng.choice(list(split_values))
                    split = (
                        2 * node_no + 1,
                        2 * node_no + 2,
                        feature_names.index(feature),
                        split_values[feature],
                        rng.uniform(1, 9),
                    )
                    leaf = (
                        -1,
                        -1,
                        -1,
                        rng.gauss(-0.05 if node_no % 2 else 0.05, 0.03),
                        0.0,
                    )
                    nodes.append(
                        (
                            model_id,
                            tree_no,
                            node_no,
                            *(split if node_no < split_count else leaf),
                        )
                    )
    saved_at_offsets = {1: 1, 2: 5, 3: 5, 4: 9, 5: 2, 6: 9, 7: 9}
    detectors = [
        (
            detector_id,
            to_naive_datetime(START_TIME + saved_at_offsets[detector_id]),
            threshold,
        )
        for detector_id, threshold in thresholds.items()
    ]
    return {"detectors": detectors, "fold_models": models, "tree_nodes": nodes}


CSV_HEADER = "time,channel,PRN,Carrier_Doppler_hz,Pseudorange_m,RX_time,TOW,Carrier_phase,EC,LC,PC,PIP,PQP,TCD,CN0,spoofed"
CSV_LINE = "100,ch0,7,-250.5,2e7,1,2,3,4,5,6,7,8,9,40,1"


def make_edge_case_uploads() -> list[tuple]:
    """Generate CSV uploads covering malformed headers and lines, including one duplicate upload."""
    reversed_columns = ",".join(reversed(CSV_HEADER.upper().split(","))), ",".join(
        reversed(CSV_LINE.split(","))
    )
    csv_texts = [
        f"{CSV_HEADER}\n{CSV_LINE}\n\n{CSV_HEADER}\n{CSV_LINE},{CSV_LINE}\n1.5,,x,1,inf\n100,ch0,7\n{CSV_LINE}\n",
        "\r\n".join(reversed_columns),
        f" Time , AGC,,agc,{CSV_HEADER.replace(',PRN', '').replace(',spoofed', '')}\r\n7,1,2,3,{CSV_LINE[:-6]}\r\n",
        f"{CSV_HEADER}\n{'9' * 19}{CSV_LINE[3:]}.0\n{CSV_LINE}\r",
        f"{CSV_HEADER.replace('TOW', 'week').replace('CN0', 'snr')}\n{CSV_LINE}",
        f"\n{CSV_HEADER}\n{CSV_LINE}",
        CSV_HEADER,
        "",
        None,
    ]
    rows = [
        (i, i % 2, f"log é {i}.csv", to_naive_datetime(START_TIME + i), text)
        for i, text in enumerate(csv_texts)
    ]
    return [*rows, rows[0]]


def write_edge_case_tables(folder: Path) -> str:
    """Write all edge-case tables to ``folder`` and return the directory path."""
    return write_tables(
        folder,
        training_log=make_edge_case_log(seed=1),
        scoring_log=make_edge_case_log(seed=2, receivers=4),
        log_uploads=make_edge_case_uploads(),
        validation_scores=make_edge_case_scores(),
        **make_edge_case_detectors(),
    )
