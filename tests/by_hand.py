"""Cleaning and loading done row by row in plain Python, to check the set-based jobs against."""

import datetime
import math
import statistics
from collections import defaultdict
from dataclasses import dataclass, field


def reference_clean(rows: list[tuple], per_day: bool) -> dict[tuple, tuple]:
    """``rows`` are (ts, turbine, speed, direction, power) as received; gives sensors by (turbine, ts)."""
    series = defaultdict(dict)
    for ts, turbine, *sensors in rows:
        if ts is not None and turbine is not None:
            known = [
                None if value is None or math.isnan(value) else value
                for value in sensors
            ]
            series[turbine, ts.date() if per_day else None].setdefault(ts, known)
    kept = {}
    for (turbine, _), sent in series.items():
        times, possible = sorted(sent), {}
        for index, ts in enumerate(times):
            recent = [
                sent[time] for time in reversed(times[max(index - 2, 0) : index + 1])
            ]
            filled = tuple(
                next((v for v in values if v is not None), None)
                for values in zip(*recent)
            )
            if (
                None not in filled
                and min(filled) >= 0
                and filled[0] <= 100
                and filled[1] <= 360
            ):
                possible[ts] = filled
        powers = [sensors[2] for sensors in possible.values()]
        if len(powers) > 1 and math.inf not in powers:
            kept |= {
                (turbine, ts): s
                for ts, s in possible.items()
                if not _is_anomalous(s[2], powers, sigmas=3)
            }
    return kept


@dataclass
class ReferenceStore:
    readings: dict = field(default_factory=dict)
    summaries: dict = field(default_factory=dict)
    anomalies: dict = field(default_factory=dict)

    def run(
        self,
        rows: list[tuple],
        date: datetime.date | None,
        update: bool = False,
        window: float = 7,
    ) -> None:
        """Load one file."""
        cleaned = reference_clean(
            [row for row in rows if date in (None, row[0].date())], per_day=False
        )
        self.readings = self.readings | cleaned if update else cleaned | self.readings
        for (own_date, turbine), powers in _group_power_by_day(cleaned).items():
            self.summaries.setdefault(
                (own_date, turbine), (min(powers), max(powers), statistics.mean(powers))
            )
            history = [
                sum(past_powers)
                for (past, owner), past_powers in _group_power_by_day(
                    self.readings
                ).items()
                if owner == turbine and 0 < (own_date - past).days <= window
            ]
            if (
                date
                and len(history) > 1
                and _is_anomalous(sum(powers), history, sigmas=2)
            ):
                anomaly = (
                    sum(powers),
                    statistics.mean(history),
                    statistics.stdev(history),
                )
                self.anomalies.setdefault((own_date, turbine), anomaly)


def _is_anomalous(value: float, usual: list[float], sigmas: float) -> bool:
    return (
        abs(value - statistics.fmean(usual)) > sigmas * statistics.stdev(usual) + 1e-9
    )


def _group_power_by_day(readings: dict) -> dict[tuple, list[float]]:
    days = defaultdict(list)
    for (turbine, ts), sensors in readings.items():
        days[ts.date(), turbine].append(sensors[2])
    return days
