"""Fake HTTP hosts that log every request, and observation data that links to them."""

import random
import uuid
from collections import Counter

from furrowcast.sources.tables import create_local_df

OBSERVATION_SCHEMA = "line_no long, id long, image_url string"


def logging_host(log_dir, fails_after=None, n_bytes=0):
    """Build a fake GET with a deterministic body per URL that logs each request in `log_dir`."""
    log_dir.mkdir(exist_ok=True)

    def get(url, timeout_s):
        if fails_after is not None and len(list(log_dir.iterdir())) >= fails_after:
            raise RuntimeError("the executor is lost")
        (log_dir / uuid.uuid4().hex).write_text(url)
        if "gone" in url:
            return 404, b""
        return 200, url.encode() + random.Random(url).randbytes(n_bytes)

    return get


def count_logged_requests(log_dir) -> Counter:
    return Counter(file.read_text() for file in log_dir.iterdir())


def observations(spark, id_name_pairs):
    rows = [
        (n, id_, f"https://photos.example/{name}.png")
        for n, (id_, name) in enumerate(id_name_pairs)
    ]
    return create_local_df(spark, rows, OBSERVATION_SCHEMA)
