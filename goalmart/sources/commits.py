"""A versioned commit log that tracks the data files of a group of tables."""

import json
from collections.abc import Callable
from threading import Lock
from uuid import uuid4

from goalmart.errors import JobError
from goalmart.sources.storage import Storage

_WRITE_LOCK = Lock()


class CommitLog:
    """A directory of manifests versioned from 1. Each is self-contained, written atomically and immutable."""

    def __init__(self, storage: Storage, log_dir: str):
        self._storage = storage
        self._folder = log_dir
        self._known: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, or `(0, {})` if the log is empty.

        Versions are contiguous, so an exponential search finds the latest without listing an ever-growing directory.
        """
        cached = self._known
        version, step = cached[0], 1
        while self._storage.exists(self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._storage.exists(self._path(version + step))
        if version > cached[0]:
            cached = self._known = version, json.loads(
                self._storage.read_text(self._path(version))
            )
        return cached

    def commit(self, update: Callable[[dict], dict]) -> None:
        """Commit `update(latest manifest)`. On a write conflict, retry against the other writer's manifest."""
        with _WRITE_LOCK:
            while True:
                version, manifest = self.latest()
                temp_path = f"{self._folder}/_draft-{uuid4().hex}"
                self._storage.write_text(temp_path, json.dumps(update(manifest)))
                try:
                    # Unlike a directory, a single file becomes visible atomically even on an object store.
                    return self._storage.move(temp_path, self._path(version + 1))
                except JobError:
                    if not self._storage.exists(self._path(version + 1)):
                        raise

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
