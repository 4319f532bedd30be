"""Worker processes give back freed memory when a task ends, not only when they end themselves."""

import re
from pathlib import Path

import numpy as np

from shelfwise.llm.frames import returning_memory


def held() -> int:
    """MB that this process holds."""
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024


def test_freed_memory_goes_back_at_the_end_of_a_task():
    def run(batches):
        for batch in batches:
            small = [np.ones(8_000) for _ in range(5_000)]  # 320 MB, with a piece at the end that stays in use
            kept.append(np.ones(8_000))
            del small
            yield batch

    kept = []
    before = held()
    assert list(returning_memory(run)(iter([1]))) == [1]
    assert held() - before < 100
