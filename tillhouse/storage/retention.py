"""Retention of replaced data, so that streams and long-running sessions do not accumulate old table copies.

Only data written by the current process is ever deleted. Its data files have a process-specific name prefix, and
a retired generation is deleted only if this process retired it and wrote every file in it. Data from earlier runs
is left for the storage system's lifecycle policies to expire.
"""

from collections import defaultdict, deque
from uuid import uuid4

from tillhouse.storage.paths import StoragePath

_PROCESS_FILE_PREFIX = f"part-{uuid4().hex[:12]}"
_SUCCESS_MARKER = "_SUCCESS"

# Writer option that applies the process-specific prefix to output file names.
PROCESS_FILE_NAME_OPTIONS = {"mapreduce.output.basename": _PROCESS_FILE_PREFIX}

_retired_generations: defaultdict[str, deque[StoragePath]] = defaultdict(deque)


def record_generation(retired_dir: StoragePath, max_generations: int) -> None:
    """Track a newly retired generation and expire this process's generations beyond the latest `max_generations`."""
    generations = _retired_generations[str(retired_dir.parent)]
    generations.append(retired_dir)
    while len(generations) > max_generations:
        oldest = generations.popleft()
        if oldest.exists() and _contains_only_process_files(oldest):
            oldest.delete()


def _contains_only_process_files(directory: StoragePath) -> bool:
    app_start_time = directory.spark.sparkContext.startTime
    return all(
        name.startswith(_PROCESS_FILE_PREFIX)
        or (name == _SUCCESS_MARKER and modified_time >= app_start_time)
        for name, modified_time in directory.files()
    )
