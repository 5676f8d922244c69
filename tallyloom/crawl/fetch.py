"""Fetch pending crawl requests with per-site rate limiting."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, HTTPResponse
from itertools import count
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.crawl.schedule import DELAY_SECONDS, schedule_requests
from tallyloom.crawl.triage import max_attempts_for_kind, is_usable, classify_captures
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.staging import new_scratch_path, stage
from tallyloom.sources.tables import SCHEMAS

# Adds the ``RESPONSE_SCHEMA`` columns to requests with ``site``, ``url`` and ``turn`` (position in the site's queue).
Transport = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = "final_url string, status int, html string, captured_at timestamp"

_REQUEST_COLUMNS = ["run_id", "shop", "site", "kind", "url", "attempt"]


class SameSiteRedirectHandler(HTTPRedirectHandler):
    """Follow only same-site HTTP(S) redirects. Any other redirect is recorded as the response."""

    def redirect_request(self, request: Request, *args: object) -> Request | None:
        old_url = urlsplit(request.full_url)
        new_url = urlsplit(str(args[-1]))
        sites = {
            (url.hostname or "").removeprefix("www.") for url in (old_url, new_url)
        }
        is_same_site = new_url.scheme in ("http", "https") and len(sites) == 1
        return super().redirect_request(request, *args) if is_same_site else None


def _open_same_site(request: Request, timeout: float) -> HTTPResponse:
    return build_opener(SameSiteRedirectHandler).open(request, timeout=timeout)


@dataclass(frozen=True)
class HttpTransport:
    """Fetch pages over HTTP with the project's own user agent.

    Each site is handled by a single task, which interleaves requests to its other sites during rate-limit delays.
    ``robots.txt`` is not checked: this only completes crawls of shops that the operator has chosen to crawl.
    """

    pause_seconds: float = DELAY_SECONDS
    timeout_seconds: float = 30
    user_agent: str = "tallyloom"
    open_url: Callable = _open_same_site

    def __call__(self, requests: DataFrame) -> DataFrame:
        response_type = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_type = to_arrow_type(response_type)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Delay the first request too: a previous wave or a failed attempt of this task may have just ended.
            start_time, last_request_at = time.monotonic(), {}
            for batch in batches:
                responses = []
                for site, url in zip(
                    batch["site"].to_pylist(), batch["url"].to_pylist()
                ):
                    time.sleep(
                        max(
                            0.0,
                            last_request_at.get(site, start_time)
                            + self.pause_seconds
                            - time.monotonic(),
                        )
                    )
                    responses.append((*self._get(url), datetime.now(UTC)))
                    last_request_at[site] = time.monotonic()
                yield batch.append_column("response", pa.array(responses, arrow_type))

        num_partitions = requests.sparkSession.sparkContext.defaultParallelism
        queued = requests.repartition(num_partitions, "site").sortWithinPartitions(
            "turn", "site"
        )
        fetched = queued.mapInArrow(
            fetch_partition, StructType([*queued.schema]).add("response", response_type)
        )
        return fetched.select(*requests.columns, "response.*")

    def _get(self, url: str) -> tuple[str | None, int | None, str | None]:
        try:
            request = Request(
                quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
                headers={"User-Agent": self.user_agent},
            )
            try:
                response = self.open_url(request, timeout=self.timeout_seconds)
            except HTTPError as error:
                response = error
            with response:
                html = _decode_body(
                    response.read(), response.headers.get_content_charset("utf-8")
                )
                return response.url, response.status, html
        except (OSError, HTTPException, ValueError):
            return None, None, None


def _decode_body(body: bytes, charset: str) -> str:
    """Decode a response body, falling back to UTF-8 if Python does not recognize the charset."""
    try:
        return body.decode(charset, "replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


def fetch_pending_requests(
    captures: DataFrame,
    target: str,
    transport: Transport = HttpTransport(),
    retries: int | None = None,
    wave_size: int = 900,
) -> DataFrame:
    """Fetch the requests from ``schedule_requests`` and append the responses to the captures table at ``target``.

    Rate limiting makes each site's requests sequential, so they are processed in waves (batches) of
    ``wave_size`` per site. Each wave is written before the next starts, so a large shop does not cause
    long-running tasks and a crash loses at most one wave. Requests with unusable responses are retried
    until they reach their attempt limit, and at most ``retries`` times if set. Links on the fetched pages
    form the frontier of the next call. Returns the skipped URLs, with the reason in ``decision``.
    """
    queued, skipped = schedule_requests(captures)
    queued = queued.withColumn("attempt", (F.col("tries") + 1).cast("int"))
    next_id = (captures.agg(F.max("capture_id")).first()[0] or 0) + 1
    for _ in count() if retries is None else range(retries + 1):
        queued = stage(queued.select(*_REQUEST_COLUMNS, "turn"))
        failures_path = new_scratch_path(captures.sparkSession, "failures")
        if (max_turn := queued.agg(F.max("turn")).first()[0]) is None:
            break
        for start in range(1, max_turn + 1, wave_size):
            responses = stage(
                transport(
                    queued.where(F.col("turn").between(start, start + wave_size - 1))
                )
            )
            next_id += _append_captures(responses, next_id, target)
            classify_captures(responses).where(~is_usable()).write.parquet(
                failures_path, mode="append"
            )
        retryable = captures.sparkSession.read.parquet(failures_path).where(
            F.col("attempt") < max_attempts_for_kind()
        )
        retryable = retryable.select(*_REQUEST_COLUMNS).withColumn(
            "attempt", F.col("attempt") + 1
        )
        queued = with_row_number(
            retryable, ["site"], ["attempt", "run_id", "url"], "turn"
        )
    return skipped


def _append_captures(responses: DataFrame, first_id: int, target: str) -> int:
    numbered = with_row_number(
        responses, [], ["captured_at", "site", "turn"], "capture_id", first_id
    )
    new_captures = numbered.withColumn("is_start", F.lit(False)).to(
        StructType.fromDDL(SCHEMAS["captures"])
    )
    new_captures.write.parquet(target, mode="append")
    return responses.count()
