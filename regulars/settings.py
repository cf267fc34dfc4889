"""Configurable settings for the analysis."""

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from typing import Any

from regulars.churn.network import NetSettings
from regulars.churn.search import SearchSettings
from regulars.churn.stack import RiskThresholds
from regulars.churn.trees import BoostSettings, ForestSettings
from regulars.customers.lifetime import ChurnRule
from regulars.customers.taste import CUISINE_GROUPS


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs."""

    churn_rule: ChurnRule = ChurnRule()
    # Orders more than this many IQRs below Q1 or above Q3 are outliers (Tukey's fences).
    fence_factor: float = 1.5
    cuisine_groups: dict[str, Sequence[str]] = field(
        default_factory=CUISINE_GROUPS.copy
    )
    split_cutoff: date = date(2019, 12, 1)
    # Whether models use the temporal split instead of the stratified split.
    train_by_date: bool = False
    segments: int = 3
    elbow_segments: int = 10
    density_radius: float = 0.1
    density_neighbours: int = 5
    boost: BoostSettings = BoostSettings()
    forest: ForestSettings = ForestSettings()
    net: NetSettings = NetSettings()
    search: SearchSettings = SearchSettings()
    # Whether jobs tune the `boost` and `net` hyperparameters before fitting those models.
    tune: bool = False
    risk_levels: RiskThresholds = RiskThresholds()
    seed: int = 42

    @property
    def model_cutoff(self) -> date | None:
        """The train/test cutoff date, or None if models do not use the temporal split."""
        return self.split_cutoff if self.train_by_date else None


DEFAULTS = Settings()


def apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    """Copy `settings` with JSON-style overrides, e.g. {"segments": 4, "net": {"epochs": 30}}."""
    valid_names = [setting.name for setting in fields(settings)]
    if unknown_names := [name for name in overrides if name not in valid_names]:
        raise ValueError(
            f"unknown setting {unknown_names[0]!r}; choose from {', '.join(valid_names)}"
        )
    updates = {
        name: _coerce_value(getattr(settings, name), name, value)
        for name, value in overrides.items()
    }
    return replace(settings, **updates)


def _coerce_value(current: Any, name: str, value: Any) -> Any:
    """Coerce `value` to the type of `current`. Numbers and booleans may be given as strings."""
    if is_dataclass(current) and isinstance(value, Mapping):
        return apply_overrides(current, value)
    if isinstance(value, str):
        with suppress(ValueError):
            value = (
                date.fromisoformat(value)
                if isinstance(current, date)
                else json.loads(value)
            )
    if type(current) is float and type(value) is int:
        return float(value)
    if type(value) is not type(current):
        raise ValueError(f"setting {name!r} cannot be {value!r}")
    return value
