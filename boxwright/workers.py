"""Per-worker caching of expensive objects, so that Python workers reuse them across tasks."""

import sys
import uuid
from collections.abc import Callable
from types import ModuleType


def get_worker_state(name: str) -> dict:
    """Return a named dictionary that persists for the lifetime of this process.

    This package is serialized with each task, so its own globals do not persist between tasks.
    """
    state_module = sys.modules.setdefault(
        "_boxwright_worker", ModuleType("_boxwright_worker")
    )
    return vars(state_module).setdefault(name, {})


class WorkerCachedLoader:
    """Cache a loader's result per worker, across all tasks and jobs that share this wrapper.

    Each worker holds an LRU cache with the results of at most ``KEPT`` loaders.
    """

    KEPT = 2

    def __init__(self, load: Callable[[], object]):
        is_wrapped = isinstance(load, WorkerCachedLoader)
        self._load, self._key = (
            (load._load, load._key) if is_wrapped else (load, uuid.uuid4())
        )

    def __call__(self) -> object:
        cache = get_worker_state("loaded")
        if self._key in cache:
            cache[self._key] = cache.pop(self._key)
        else:
            while len(cache) >= self.KEPT:
                del cache[next(iter(cache))]
            cache[self._key] = self._load()
        return cache[self._key]
