"""Test that batch processing reuses freed memory instead of repeatedly requesting it from the OS."""

import subprocess
import sys
from pathlib import Path

PAGE_FAULTS_SCRIPT = """
import resource
import numpy as np
from panelkit.models.batches import reuse_freed_memory

reuse_freed_memory()
for _ in range(5):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    arrays = [np.ones(1 << 17) for _ in range(24)]
    del arrays
    print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


def test_later_batches_reuse_freed_memory():
    command = [sys.executable, "-c", PAGE_FAULTS_SCRIPT]
    first_faults, *later_faults = map(
        int,
        subprocess.check_output(
            command, cwd=Path(__file__).parents[1], timeout=120
        ).split(),
    )
    assert sum(later_faults) < first_faults / 4
