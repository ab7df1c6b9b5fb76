"""Checkpointed job steps that retry on failure and are skipped on resume once complete."""

from __future__ import annotations

import json
import logging
import posixpath
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from tripmart.storage.files import unique_name
from tripmart.storage.warehouse import Table, Warehouse

_log = logging.getLogger(__name__)

Action = Callable[[], Sequence[Table] | None]

_LAST_STEP = "publish"


class RunStopped(Exception):
    """Raised when a run reaches its `stop_before` step."""


@dataclass(frozen=True)
class Run:
    """A single run of a job.

    Each completed step writes a checkpoint, `<warehouse>/_runs/<job>/<run_id>/<step>.json`, listing
    its output tables. `stop_before` ends the run early, for example to inspect those tables.
    """

    warehouse: Warehouse
    job: str
    run_id: str = field(default_factory=unique_name)
    retries: int = 1
    retry_delay_seconds: float = 10.0
    stop_before: str | None = None

    @classmethod
    def resume(cls, warehouse: Warehouse, job: str) -> Run:
        """Return the job's latest run if it has not published, otherwise a new run."""
        run_dirs = warehouse.files.glob(f"{warehouse.root}/_runs/{job}/*")
        if run_dirs and not warehouse.files.exists(f"{run_dirs[-1]}/{_LAST_STEP}.json"):
            return cls(warehouse, job, posixpath.basename(run_dirs[-1]))
        return cls(warehouse, job)

    def step(self, name: str, action: Action) -> list[Table]:
        """Execute a step unless this run already completed it, and return its output tables."""
        files = self.warehouse.files
        checkpoint_path = (
            f"{self.warehouse.root}/_runs/{self.job}/{self.run_id}/{name}.json"
        )
        if files.exists(checkpoint_path):
            _log.info("%s: %s is finished already", self.job, name)
            return [
                Table(**table) for table in json.loads(files.read_text(checkpoint_path))
            ]
        if name == self.stop_before:
            raise RunStopped(f"{self.job} stopped before {name}")
        tables = list(self._attempt(name, action) or ())
        files.create_text(
            checkpoint_path, json.dumps([asdict(table) for table in tables])
        )
        _log.info("%s: finished %s", self.job, name)
        return tables

    def publish(self, tables: Sequence[Table]) -> None:
        """Publish the tables atomically as the final step of the run."""
        self.step(_LAST_STEP, lambda: self.warehouse.publish(tables))

    def _attempt(self, name: str, action: Action) -> Sequence[Table] | None:
        for _ in range(self.retries):
            try:
                return action()
            except Exception:
                _log.warning(
                    "%s: %s failed, trying again", self.job, name, exc_info=True
                )
                time.sleep(self.retry_delay_seconds)
        return action()
