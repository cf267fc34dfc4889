"""Lazily built stages that several threads can share."""

import threading
from collections.abc import Callable
from functools import wraps
from typing import Any


def stage(build: Callable[[Any], Any]) -> property:
    """A cached property that is built once even if concurrent branches of a job ask for it."""

    @wraps(build)
    def built(owner: Any) -> Any:
        kept, name = vars(owner), build.__name__
        with kept.setdefault(f"_{name}_lock", threading.Lock()):
            if name not in kept:
                kept[name] = build(owner)
        return kept[name]

    return property(built)
