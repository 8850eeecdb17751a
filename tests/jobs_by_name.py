"""Look up a job function by its query name across the job modules."""

from __future__ import annotations

from tremor.plans import corrections, feed, loads, report
from tremor.streaming import jobs as streaming
from tremor.streaming import swarms

MODULES = (report, feed, loads, corrections, streaming, swarms)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
