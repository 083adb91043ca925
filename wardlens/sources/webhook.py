"""Post payloads to a chat service webhook from the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from http import HTTPStatus
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Sends one payload with an idempotency key and returns the HTTP status, or 0 if there was no response.
Post = Callable[[str, str], int]


def webhook(url: str, timeout_seconds: float = 10) -> Post:
    """Create a :data:`Post` callable for an incoming-webhook URL."""

    def post(payload: str, idempotency_key: str) -> int:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": idempotency_key,
        }
        request = urllib.request.Request(url, payload.encode(), headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status
        except urllib.error.HTTPError as error:
            return error.code
        except (OSError, HTTPException):
            return 0

    return post


def send_all(
    messages: DataFrame,
    post: Post,
    concurrency: int,
    max_attempts: int = 4,
    pause_seconds: float = 1,
) -> DataFrame:
    """Post each row's ``payload`` and add the ``http_status`` and ``attempts`` columns.

    ``message_key`` is the idempotency key. ``concurrency`` sets the number of posting tasks; tune it to the service's
    rate limit. Connection failures, server errors and HTTP 429 responses are retried with exponential backoff.
    Requests are sent every time the result is evaluated, so write it exactly once.
    """

    def send_with_retry(payload: str, idempotency_key: str) -> tuple[int, int]:
        for attempt in range(1, max_attempts + 1):
            status = post(payload, idempotency_key)
            is_retryable = (
                status in (0, HTTPStatus.TOO_MANY_REQUESTS)
                or status >= HTTPStatus.INTERNAL_SERVER_ERROR
            )
            if not is_retryable or attempt == max_attempts:
                break
            time.sleep(pause_seconds * 2 ** (attempt - 1))
        return status, attempt

    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = list(map(send_with_retry, batch["payload"], batch["message_key"]))
            yield batch.join(
                pd.DataFrame(
                    results, index=batch.index, columns=["http_status", "attempts"]
                )
            )

    schema = (
        StructType(list(messages.schema))
        .add("http_status", "integer")
        .add("attempts", "integer")
    )
    return messages.repartition(concurrency, "message_key").mapInPandas(
        send_batches, schema
    )
