"""Reading schemas and default thresholds for cleaning and anomaly detection."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

SENSORS = ("wind_speed", "wind_direction", "power_output")
READING_COLUMNS = ("ts", "turbine_id", *SENSORS)
FEED_COLUMNS = ("ingest_seq", *READING_COLUMNS)
READING_KEY = ("turbine_id", "ts")
TURBINE_KEY = ("turbine_id",)
TURBINE_DAY_KEY = ("date", "turbine_id")

# Maps each reading column to its CSV header name.
CSV_HEADERS = {
    column: "timestamp" if column == "ts" else column for column in READING_COLUMNS
}

SENSOR_SCHEMA = ", ".join(f"{sensor} double" for sensor in SENSORS)
SEQUENCED_SCHEMA = (
    f"ingest_seq bigint, ts timestamp_ntz, turbine_id bigint, {SENSOR_SCHEMA}"
)
FEED_SCHEMA = f"{SEQUENCED_SCHEMA}, received_at timestamp_ntz"


class Bounds(NamedTuple):
    """An inclusive range; ``None`` means unbounded on that side."""

    min: float | None = None
    max: float | None = None


Limits = Mapping[str, Bounds]

# Physically valid ranges: speed in m/s, direction in degrees, power in MW.
DEFAULT_LIMITS: Limits = {
    "wind_speed": Bounds(0.0, 100.0),
    "wind_direction": Bounds(0.0, 360.0),
    "power_output": Bounds(0.0, None),
}

# Forward-fill limits, and detection thresholds for outlier readings and daily anomalies.
MAX_FILL_ROWS = 2
MAX_FILL_MINUTES = 10
OUTLIER_SIGMAS = 3.0
IQR_MULTIPLIER = 1.5
WINDOW_DAYS = 7
ANOMALY_SIGMAS = 2.0

# Inclusive turbine ID range for each group, used when the fleet has no groups table.
DEFAULT_GROUPS = {1: (1, 5), 2: (6, 10), 3: (11, 15)}

# Fallback reporting interval for turbines that have none in their metadata.
DEFAULT_REPORT_MINUTES = 60


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns`` (case-sensitive)."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(f"input lacks required columns: {', '.join(missing_columns)}")
