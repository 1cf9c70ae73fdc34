"""Typed settings, their defaults and config file loading."""

import tomllib
from dataclasses import dataclass, fields, replace
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple

from doorpulse.schemas import ALGORITHMS, FEATURES, LEVELS


class Phase(NamedTuple):
    """A half-open interval ``[start, end)`` of a door movement, in seconds since the trigger."""

    name: str
    start: float
    end: float


# The phases of a standard door movement.
STANDARD_PHASES = (
    Phase("idle", 0.0, 0.78),
    Phase("startup", 0.78, 1.0),
    Phase("steady", 1.0, 2.75),
    Phase("decel", 2.75, 3.3),
    Phase("bounce", 3.3, 4.15),
    Phase("lock", 4.15, 4.35),
    Phase("after", 4.35, 11.0),
)

# Typical lookback window for weekly retraining.
LOOKBACK_DAYS = 90


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for the warning and danger labels."""

    warning: float = 0.60
    danger: float = 0.80

    def __post_init__(self) -> None:
        if self.warning > self.danger:
            raise ValueError(
                "the warning threshold must not exceed the danger threshold"
            )


@dataclass(frozen=True)
class Folders:
    """Input and output directories for scheduled runs. Any path accessible to Spark is supported."""

    raw_dir: str = "data/raw"
    features_dir: str = "data/features"
    results_dir: str = "data/results"
    models_dir: str = "models"
    reports_dir: str = "reports"

    @classmethod
    def under(cls, root: str) -> "Folders":
        return cls(**{f.name: f"{root}/{f.default}" for f in fields(cls)})


@dataclass(frozen=True)
class Settings:
    """Per-site configuration.

    levels: whether models are trained per door (individual), per operation (unified) or both.
    excluded_features: features to exclude from training even if they are present in the table.
    contamination: the fraction of training rows that a detector treats as outliers.
    approximate_lof: search only the nearest cells for neighbours, which misses a few but scales near-linearly.
    train_days: the training lookback window in days; None trains on all rows.
    calibrated: calibrate scores against each model's training data, so that only unusual rows score high.
    platform: the station and line whose models are used for scoring, if the store covers a whole network.
    """

    folders: Folders = Folders()
    phases: tuple[Phase, ...] = STANDARD_PHASES
    levels: tuple[str, ...] = LEVELS
    algorithms: tuple[str, ...] = ALGORITHMS
    excluded_features: tuple[str, ...] = ()
    contamination: float = 0.01
    approximate_lof: bool = False
    train_days: int | None = None
    thresholds: Thresholds = Thresholds()
    calibrated: bool = False
    platform: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        for values, valid in (
            (self.algorithms, ALGORITHMS),
            (self.levels, LEVELS),
            (self.excluded_features, FEATURES),
        ):
            if unknown := sorted(set(values) - set(valid)):
                raise ValueError(f"unknown names {unknown}; choose from {list(valid)}")
        if not self.algorithms or len(set(self.algorithms)) < len(self.algorithms):
            raise ValueError("name at least one detector, and each only once")
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must lie in (0, 0.5]")
        if self.train_days is not None and self.train_days < 1:
            raise ValueError("train_days must be positive")
        bounds = [
            bound
            for phase in sorted(self.phases, key=lambda p: p.start)
            for bound in phase[1:]
        ]
        if not bounds or any(earlier > later for earlier, later in pairwise(bounds)):
            raise ValueError(
                "phases must be given, end after they start and not overlap"
            )


def load_settings(path: str | None) -> Settings:
    """Read a TOML or YAML settings file. Missing keys use their defaults and unknown sections are ignored."""
    if path is None:
        return Settings()
    config = _parse_config_file(Path(path))
    data, extraction, detection, thresholds = (
        config.get(section) or {}
        for section in ("data", "feature_extraction", "anomaly_detection", "thresholds")
    )
    settings = Settings(
        folders=Folders(
            **{f.name: data[f.name] for f in fields(Folders) if f.name in data}
        ),
        levels=tuple(
            level for level in LEVELS if detection.get(f"{level}_model", True)
        ),
        algorithms=tuple(detection.get("models", ALGORITHMS)),
        excluded_features=tuple(detection.get("excluded_features", ())),
        contamination=detection.get("contamination", Settings.contamination),
        approximate_lof=detection.get("approximate_lof", Settings.approximate_lof),
        train_days=data.get("train_days"),
        thresholds=Thresholds(**thresholds),
        calibrated=detection.get("calibrated", Settings.calibrated),
    )
    if "phases" in extraction:
        settings = replace(
            settings,
            phases=tuple(
                Phase(name, *span) for name, span in extraction["phases"].items()
            ),
        )
    return settings


def _parse_config_file(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"reading {path} needs PyYAML; a .toml file works without it"
        ) from error
    return yaml.safe_load(text) or {}
