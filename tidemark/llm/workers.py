"""Objects that Python workers build once and keep between tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast

_kept: dict[tuple[str, str], Any] = {}


class Shipped:
    """File contents of bounded size sent to the workers, and what they build of them."""

    def __init__(self, content: Broadcast, build: Callable[[bytes], Any]) -> None:
        self.content, self.build = content, build
        self.key = (build.__qualname__, hashlib.sha256(content.value).hexdigest())

    def get(self) -> Any:
        """The built object; a worker holds one for each kind."""
        if self.key not in _kept:
            for old in [key for key in _kept if key[0] == self.key[0]]:
                del _kept[old]
            _kept[self.key] = self.build(self.content.value)
        return _kept[self.key]


def release() -> None:
    """Drop what earlier stages built in this worker.  Stages that hold nothing themselves call
    it first, since workers outlive stages and their memory adds up."""
    _kept.clear()


def ship_file(spark, path: str, build: Callable[[bytes], Any]) -> Shipped:
    """Read a file on the machine that starts the job and make it known to all workers."""
    with open(path, "rb") as file:
        return Shipped(spark.sparkContext.broadcast(file.read()), build)
