"""Duration logging for job steps."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def timed(step: str) -> Iterator[None]:
    """Log the duration of a block. On failure, log an error with the step name and re-raise."""
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error("%s failed after %.2f s", step, time.monotonic() - start_time)
        raise
    log.info("%s took %.2f s", step, time.monotonic() - start_time)
