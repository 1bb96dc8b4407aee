import platform
import resource
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import DEFAULT, Mock, patch

import numpy as np

from cutline.models import binned_rows


def page_faults_of_levels() -> list[int]:
    with patch.multiple(binned_rows, Files=DEFAULT, shared_folder=DEFAULT):
        binned_rows.DistributedBlocks(Mock(), Mock(getNumPartitions=lambda: 2))
    faults = []
    for _ in range(10):
        sums = [np.ones((16, 2, 3000)) for _ in range(12)]
        sums.clear()
        faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
    return faults


def test_later_levels_reuse_the_memory_of_the_first_under_glibc():
    with ProcessPoolExecutor(1, get_context("spawn")) as fresh:
        first, *_, last = fresh.submit(page_faults_of_levels).result()
    assert last - first < 1000 or platform.libc_ver()[0] != "glibc"
