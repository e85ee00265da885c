"""Per-host rate limiting, retries and circuit breaking for fetch tasks."""

import math
import random
import threading
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException

# Status codes below 500 that indicate a transient failure.
RETRYABLE_STATUSES = (408, 425, 429)

# (status, content, error message); the error is set only when there is no status.
HttpResult = tuple[int | None, bytes | None, str | None]


@dataclass(frozen=True)
class HostPolicy:
    """Retry, rate limit and circuit breaker settings. All three are disabled by default.

    On transient failures, a request is tried up to `attempts` times, with exponential backoff
    starting at about `backoff_s`. The backoff also delays the task's other requests to that host.
    `requests_per_second` limits the request rate per host across all tasks.

    Waiting for every timeout from an unavailable host would block a commit for hours. So after
    `down_after` consecutive requests fail with transient errors, a task fails its remaining
    requests to that host without sending them. The next commit tries the host again.
    """

    attempts: int = 1
    backoff_s: float = 2.0
    requests_per_second: float = math.inf
    down_after: int | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1 or (self.down_after is not None and self.down_after < 1):
            raise ValueError(
                "Attempts, and the failures that mark a host down, must be above 0"
            )
        if self.backoff_s < 0 or not self.requests_per_second > 0:
            raise ValueError("A pause cannot be negative, and the pace must be above 0")


class HostThrottle:
    """Per-host throttling state for one task. `n_lanes` tasks share each host's rate limit."""

    def __init__(self, policy: HostPolicy, n_lanes: int):
        self._policy = policy
        self._gap_s = n_lanes / policy.requests_per_second
        self._lock = threading.Lock()
        self._free_at: dict[str, float] = {}
        self._failures_in_a_row: Counter[str] = Counter()

    def answer(self, host: str, request: Callable[[], tuple[int, bytes]]) -> HttpResult:
        """Send a request, applying the policy's rate limit, retries and circuit breaker."""
        if self._failures_in_a_row[host] >= (self._policy.down_after or math.inf):
            return None, None, f"not asked, because {host} seems to be down"
        delay_s = 0.0
        for attempt in range(self._policy.attempts):
            self._await_turn(host, delay_s)
            result, is_retryable = _send_request(request)
            if not is_retryable:
                break
            # Add jitter so that tasks that failed together do not retry at the same time.
            delay_s = self._policy.backoff_s * 2**attempt * random.uniform(1, 1.5)
        with self._lock:
            self._failures_in_a_row[host] = (
                self._failures_in_a_row[host] + 1 if is_retryable else 0
            )
        return result

    def _await_turn(self, host: str, delay_s: float) -> None:
        with self._lock:
            now = time.monotonic()
            start = max(now + delay_s, self._free_at.get(host, now))
            self._free_at[host] = start + self._gap_s
        time.sleep(start - now)


def _send_request(request: Callable[[], tuple[int, bytes]]) -> tuple[HttpResult, bool]:
    """Return the result and whether it is a retryable failure. An invalid URL or body is not."""
    try:
        status, content = request()
    except (OSError, ValueError, HTTPException) as exc:
        error = f"{type(exc).__name__}: {exc}"
        return (None, None, error), not isinstance(exc, ValueError)
    return (status, content, None), status >= 500 or status in RETRYABLE_STATUSES
