"""Durable checkpoints for the completed steps of a run."""

import json
from collections.abc import Callable
from typing import Any

from tillhouse.storage.paths import StoragePath


class RunJournal:
    """A folder with one small JSON checkpoint per completed step, written only after its output is persisted."""

    def __init__(self, folder: StoragePath):
        self.folder = folder

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Return the step's checkpointed result, running `action` first if the step has not completed yet."""
        checkpoint_path = self.folder / f"{step}.json"
        if not checkpoint_path.exists():
            checkpoint_path.write_text(json.dumps(action(), indent=2, default=str))
        return json.loads(checkpoint_path.read_text())
