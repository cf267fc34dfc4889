import json
import shutil
from datetime import date

import pytest
from regulars.churn.network import NetModel
from regulars.settings import DEFAULTS, apply_overrides


def test_settings_are_overridden_by_name():
    settings = apply_overrides(
        DEFAULTS, {"split_cutoff": "2020-01-31", "net": {"epochs": "3"}}
    )
    assert (settings.split_cutoff, settings.net.epochs) == (date(2020, 1, 31), 3)
    assert settings.net.hidden1 == DEFAULTS.net.hidden1
    assert (
        apply_overrides(DEFAULTS, {"tune": "false", "fence_factor": "1.5"}) == DEFAULTS
    )
    for invalid_override in (
        {"segmnets": 4},
        {"net": 3},
        {"segments": "many"},
        {"segments": 2.5},
    ):
        with pytest.raises(ValueError):
            apply_overrides(DEFAULTS, invalid_override)
