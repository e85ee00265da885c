"""Tests for rate limiting, retries and circuit breaking, using fake hosts and a fake clock."""

from types import SimpleNamespace

import numpy as np
import pytest

from furrowcast.sources import host_policy
from furrowcast.sources.host_policy import HostThrottle, HostPolicy
from furrowcast.sources.transport import HttpTransport, http_get
from tests.support import collect_sorted_rows


@pytest.fixture
def clock(monkeypatch):
    """Patch in a fake clock that advances only when sleep() is called."""
    fake_time = SimpleNamespace(now=0.0, monotonic=lambda: fake_time.now)
    fake_time.sleep = lambda seconds: setattr(fake_time, "now", fake_time.now + seconds)
    monkeypatch.setattr(host_policy, "time", fake_time)
    return fake_time


def make_scripted_request(clock, *statuses):
    """Return a request stub and a list that records its call times.

    The stub returns the given statuses in order. A status of None raises TimeoutError.
    """
    call_times = []

    def request():
        call_times.append(clock.now)
        if (status := statuses[len(call_times) - 1]) is None:
            raise TimeoutError("timed out")
        return status, b"body"

    return request, call_times


def test_retries_transient_failures_with_exponential_backoff(clock):
    request, call_times = make_scripted_request(clock, None, 503, 429, 200)
    assert HostThrottle(HostPolicy(attempts=5), 1).answer("a", request) == (
        200,
        b"body",
        None,
    )
    assert all(
        1 <= jitter_factor <= 1.5 for jitter_factor in np.diff(call_times) / [2, 4, 8]
    )


def test_404_is_not_retried_and_exhausted_retries_return_last_error(clock):
    throttle = HostThrottle(HostPolicy(attempts=2), 1)
    assert (
        throttle.answer("a", make_scripted_request(clock, 404)[0])[0] == 404
        and clock.now == 0
    )
    assert (
        throttle.answer("a", make_scripted_request(clock, 503, None)[0])[2]
        == "TimeoutError: timed out"
    )


def test_invalid_url_is_not_retried_or_counted_as_host_failure(clock):
    throttle = HostThrottle(HostPolicy(attempts=3, down_after=1), 1)
    assert "only http" in throttle.answer("a", lambda: http_get("ftp://a/1.png", 1))[2]
    assert (
        throttle.answer("a", make_scripted_request(clock, 200)[0])[0] == 200
        and clock.now == 0
    )


def test_rate_limit_is_split_across_tasks_and_applied_per_host(clock):
    throttle = HostThrottle(HostPolicy(requests_per_second=8), n_lanes=4)
    request, call_times = make_scripted_request(clock, *[200] * 5)
    for host in "aabaa":
        throttle.answer(host, request)
    assert call_times == [0, 0.5, 0.5, 1, 1.5]


def test_only_consecutive_failures_mark_host_as_down(clock):
    throttle = HostThrottle(HostPolicy(down_after=2), 1)
    request, _ = make_scripted_request(clock, None, 404, 502, None, 200)
    statuses = [throttle.answer(host, request)[0] for host in "aaaaab"]
    assert statuses == [None, 404, 502, None, None, 200]
    assert throttle.answer("a", request)[2] == "not asked, because a seems to be down"


def test_circuit_breaker_limits_timeouts_per_task(spark):
    def fake_get(url, timeout_s):
        if "down" in url:
            raise TimeoutError("timed out")
        return 200, b""

    urls_df = spark.range(400).selectExpr(
        "concat('http://', if(id < 300, 'down', 'up'), '/', id) url"
    )
    transport = HttpTransport(
        4, 1, fake_get, tasks_per_host=2, policy=HostPolicy(down_after=5)
    )
    assert collect_sorted_rows(transport(urls_df, 1).groupBy("error").count()) == [
        (None, 100),
        ("TimeoutError: timed out", 10),
        ("not asked, because down seems to be down", 290),
    ]


@pytest.mark.parametrize(
    "setting",
    [{"attempts": 0}, {"backoff_s": -1}, {"requests_per_second": 0}, {"down_after": 0}],
)
def test_rejects_invalid_policy_settings(setting):
    with pytest.raises(ValueError):
        HostPolicy(**setting)
