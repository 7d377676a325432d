"""Scheduled runs: retry a whole load once after a failure.

Loads replace every output, so a retry after a partial first attempt leaves
the same tables as one clean run.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

R = TypeVar("R")

RETRIES = 1
RETRY_WAIT_SECONDS = 15.0


class RunFailed(RuntimeError):
    """A scheduled run failed on every attempt; carries the last failure message."""


def run_with_retry(
    job: Callable[[], R],
    retries: int = RETRIES,
    wait_seconds: float = RETRY_WAIT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> R:
    """Call ``job``; after a failure wait and try again, up to ``retries`` more times."""
    attempt = 0
    while True:
        attempt += 1
        try:
            result = job()
            log.info("run succeeded on attempt %d", attempt)
            return result
        except Exception as exc:
            log.error("run attempt %d failed: %s", attempt, exc)
            if attempt > retries:
                raise RunFailed(f"run failed after {attempt} attempts: {exc}") from exc
            sleep(wait_seconds)
