"""Shipping the package to the workers."""

from __future__ import annotations

import time
from multiprocessing.pool import ThreadPool
from types import SimpleNamespace

from cairn import session


def test_jobs_side_by_side_ship_the_package_once():
    shipped = []

    def add(path):
        time.sleep(0.2)
        shipped.append(path)

    made_up = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made-up-application", addPyFile=add))
    with ThreadPool(4) as pool:
        pool.map(session.ship_package, [made_up] * 4, chunksize=1)
    assert len(shipped) == 1
