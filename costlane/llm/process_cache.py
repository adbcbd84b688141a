"""Values that outlive a task.

Functions travel to the executors by value, with their modules' globals, so what
a task puts into a global is gone when it ends. Python workers live on; this keeps
values for the next task of the same worker.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

_HOLDER = "costlane_process_cache"


def cached(key: Any, make: Callable[[], Any]) -> Any:
    """The value that this process keeps under ``key``, made at first use."""
    values = vars(sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER))).setdefault("values", {})
    if key not in values:
        values[key] = make()
    return values[key]
