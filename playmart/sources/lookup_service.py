"""Query the achievement service for games and ingest its responses.

A lazy plan would call the service again on every action, so responses are written to a table
first and all downstream steps read that table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.games.achievements import last_answers
from playmart.operators.skew import will_be_broadcast
from playmart.sources import paced_requests
from playmart.sources.paced_requests import RateLimitedFetcher, Transport, http_get
from playmart.storage import files
from playmart.storage.scratch import materialize, new_scratch_path
from playmart.storage.tables import read_table

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(paced_requests)

URL_TEMPLATE = "https://stats.example.invalid/achievements?gameid={game_id}"
RESPONSE_SCHEMA = "game_id bigint, url string, status int, body string, error string"


class LookupService(Protocol):
    """Interface for services that respond to lookup requests."""

    # Approximate number of responses per write, and so the most an interruption can lose. None disables batching.
    batch_size: int | None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `status`, `body` and `error` to each `(game_id, url)` row. A failed request has a null status."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client that calls the remote service from `connections` tasks sharing one overall rate limit.

    After a 429, a connection backs off for `throttle_pause` seconds and continues with the next game. With the
    default of one connection, this pauses the whole lookup. Tasks can't signal each other, so any other connections
    continue until they are throttled themselves. Keep speculative execution off, since a duplicate task would send
    requests on top of the rate limit. Responses are written about every `batch_seconds`.
    """

    requests_per_second: float = 2.0
    timeout: float = 10.0
    throttle_pause: float = 10.0
    connections: int = 1
    batch_seconds: float = 120.0
    transport: Transport = http_get

    @classmethod
    def at_rate(cls, requests_per_second: float) -> "HttpService":
        """Create a service with the fewest connections that sustain the given rate, assuming 250 ms latency."""
        return cls(requests_per_second, connections=math.ceil(requests_per_second / 4))

    @property
    def batch_size(self) -> int:
        return math.ceil(self.requests_per_second * self.batch_seconds)

    def answer(self, requests: DataFrame) -> DataFrame:
        interval = self.connections / self.requests_per_second
        fetcher = RateLimitedFetcher(
            self.transport, interval, self.timeout, self.throttle_pause
        )
        return (
            requests.select("game_id", "url")
            .repartition(self.connections)
            .mapInArrow(fetcher, RESPONSE_SCHEMA)
        )


@dataclass(frozen=True)
class RecordedLookupService:
    """Lookup service that replays each game's latest recorded response. It needs no rate limiting."""

    responses: DataFrame
    batch_size: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        responses = self.responses
        game_ids = requests.select("game_id")
        if will_be_broadcast(game_ids):
            responses = responses.join(game_ids, "game_id", "left_semi")
        return requests.join(last_answers(responses), "game_id", "left").selectExpr(
            "game_id",
            "url",
            "status",
            "body",
            "IF(response_id IS NULL, 'no answer', error) AS error",
        )


def build_request_url(url_template: str) -> Column:
    """Build the request URL by substituting each row's `game_id` for `{game_id}` in the template."""
    if "{game_id}" not in url_template:
        raise ValueError(f"The URL template lacks {{game_id}}: {url_template}")
    return F.replace(
        F.lit(url_template), F.lit("{game_id}"), F.col("game_id").cast("string")
    )


def _iter_batches(requests: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield the requests in batches of about `batch_size`.

    They are written up front, partitioned by batch, so each batch scans only its own partition.
    """
    spark = requests.sparkSession
    requests = materialize(requests)
    folder = new_scratch_path(spark, "requests")
    num_batches = math.ceil(requests.count() / batch_size)
    batched = requests.withColumn(
        "batch", F.pmod(F.xxhash64("game_id"), F.lit(max(num_batches, 1)))
    )
    batched.repartition("batch").write.partitionBy("batch").parquet(folder)
    for name in files.list_names(spark, folder):
        if name.startswith("batch="):
            yield spark.read.schema(requests.schema).parquet(f"{folder}/{name}")


def ingest_responses(
    games: DataFrame,
    service: LookupService,
    path: str,
    url_template: str = URL_TEMPLATE,
) -> DataFrame:
    """Fetch and append a response for each game missing from the table at `path`, and return that table.

    `games` must have one row per `game_id`. Each batch is appended by one Spark job, which commits only the
    output of successful tasks, so task retries don't create duplicate responses.
    """
    spark = games.sparkSession
    pending_games = games.select("game_id").join(
        read_table(spark, path, RESPONSE_SCHEMA), "game_id", "left_anti"
    )
    requests = pending_games.withColumn("url", build_request_url(url_template))
    if service.batch_size is None:
        service.answer(requests).write.mode("append").parquet(path)
    else:
        for batch in _iter_batches(requests, service.batch_size):
            service.answer(batch).write.mode("append").parquet(path)
    return read_table(spark, path, RESPONSE_SCHEMA)
