"""Thresholds and rules of the cleaning job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningConfig:
    # Text form of both trip times: two-digit month, day, hour, minute, second and AM/PM.
    time_pattern: str = "MM/dd/yyyy hh:mm:ss a"
    time_regex: str = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$"
    # Percentiles of the outlier bounds and of the fare floor.
    lower_quantile: float = 0.005
    upper_quantile: float = 0.995
    floor_quantile: float = 0.01
    # Rank error of approximate percentiles, as a share of the values.  The budget is
    # 0.001; a tighter sketch keeps the result inside it whatever the partitioning.
    approx_relative_error: float = 0.0001
    # A lookup is broadcast only when its row count is at most this.
    broadcast_row_limit: int = 1_000_000
    # Stricter rules, off by default: drop trips ending in their pickup zone and non-positive fares.
    drop_same_zone: bool = False
    require_positive_fare: bool = False

    @property
    def approx_accuracy(self) -> int:
        return int(round(1.0 / self.approx_relative_error))


DEFAULT_CONFIG = CleaningConfig()
STRICT_CONFIG = CleaningConfig(drop_same_zone=True, require_positive_fare=True)
