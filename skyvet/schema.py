"""Column names and settings shared across the library.

A *line* is the record for one channel of one receiver in one second. An *epoch* is all lines of a receiver in one
second. A *series* is all lines of one channel of a receiver, ordered by time and then by line ID.
"""

EPOCH_KEYS = ("receiver_id", "epoch_time")
SERIES_KEYS = ("receiver_id", "channel")
LINE_KEYS = ("line_id", "receiver_id", "epoch_time", "channel")

# Readings reported by the receiver on every line.
READING_COLUMNS = (
    "prn",
    "carrier_doppler_hz",
    "pseudorange_m",
    "rx_time",
    "tow",
    "carrier_phase",
    "ec",
    "lc",
    "pc",
    "pip",
    "pqp",
    "tcd",
    "cn0",
)

# The satellite number (PRN) is the only optional reading column.
MEASUREMENT_COLUMNS = tuple(name for name in READING_COLUMNS if name != "prn")

# A line is corrupt if either of these is null or non-numeric.
REQUIRED_READINGS = ("pseudorange_m", "carrier_doppler_hz")

# Key, label and arrival time columns. All other columns are readings in a log and features in a feature table.
METADATA_COLUMNS = (*LINE_KEYS, "spoofed", "received_at")

# Incrementally updated feature tables also record the batch in which each epoch first appeared.
FEATURE_METADATA_COLUMNS = (*METADATA_COLUMNS, "first_batch")

FOLD_COUNT = 5
DEFAULT_THRESHOLD = 0.5


def quoted(name: str) -> str:
    """Return a column name as a SQL identifier, quoting and escaping it if needed."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else "`" + name.replace("`", "``") + "`"
    )
