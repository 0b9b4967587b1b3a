"""Job settings and defaults. Credentials are read from the environment, never from settings."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from txnrisk.functions.features import TYPE_CODES

ALERT_THRESHOLD = 0.5
CONCURRENT_SENDS = 32
REPLAY_ROWS_PER_SECOND = 500
SEED = 42


@dataclass(frozen=True)
class WindowSettings:
    """Per-sender event-time window durations and allowed lateness, in seconds."""

    tumbling_s: int = 60
    sliding_s: int = 30
    slide_s: int = 10
    lateness_s: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.tumbling_s, self.sliding_s, self.slide_s) <= 0
            or self.lateness_s < 0
        ):
            raise ValueError(
                "window lengths must be positive and lateness must not be negative"
            )
        if self.sliding_s % self.slide_s or self.tumbling_s % self.slide_s:
            raise ValueError("both window lengths must be multiples of the slide")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. `max_bins` limits the number of bins used to discretize each feature."""

    trees: int = 200
    max_depth: int = 12
    seed: int = SEED
    max_bins: int = 32


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. See the README for details on each setting.

    Kafka topics use the format `kafka://host:port/name`; any other value is treated as a folder path.
    """

    transactions: str = "kafka://localhost:9092/transactions"
    alerts: str = "kafka://localhost:9092/alerts"
    model: str = "model"
    output: str = "output"
    threshold: float = ALERT_THRESHOLD
    starting_offsets: str = "latest"
    batch_limit: int | None = None
    trigger_interval: str | None = None
    remember_ids_for: str | None = None
    keep_velocity: bool = False
    window_feed: str | None = None
    notify_every_s: int | None = None
    concurrent_sends: int = CONCURRENT_SENDS
    database_url: str | None = None
    database_table: str = "fraud_events"
    type_codes: Mapping[str, int] = field(default_factory=TYPE_CODES.copy)
    windows: WindowSettings = WindowSettings()
    forest: ForestSettings = ForestSettings()


def load_settings(path: str) -> Settings:
    """Read settings from a TOML file with optional tables `[type_codes]`, `[windows]` and `[forest]`."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    windows = WindowSettings(**config.pop("windows", {}))
    forest = ForestSettings(**config.pop("forest", {}))
    return Settings(**config, windows=windows, forest=forest)
