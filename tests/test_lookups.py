"""Test service lookups using fake transports and responses, without network access."""

import io
import time
import urllib.error
import urllib.request

import pyarrow as pa
import pytest

from playmart.plans.enrichment import enrich_top_games, fetch_live_achievements
from playmart.sources.lookup_service import (
    HttpService,
    ingest_responses,
    build_request_url,
)
from playmart.sources.paced_requests import RateLimitedFetcher, http_get
from tests import small_store
from tests.comparison import assert_rows_equal
from tests.failures import Stopped, crash_on_nth_call
from tests.inputs import write_inputs


def make_logging_transport(log_path):
    """Return a fake transport that logs requests to a file. Game 1 times out, game 2 gets a 429, and others succeed."""

    def transport(url, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{url} {time.time()}\n")
        if url == "1":
            raise TimeoutError(f"timed out after {timeout:g} s")
        return (429, None) if url == "2" else (200, f"body {url}")

    return transport


def read_logged_requests(log_path):
    return [
        (int(url), float(ts))
        for url, ts in map(str.split, log_path.read_text().splitlines())
    ]


def test_fetcher_rate_limits_requests_and_backs_off_after_429(tmp_path):
    sleep_durations = []
    fetcher = RateLimitedFetcher(
        make_logging_transport(tmp_path / "log"),
        interval=5,
        timeout=10,
        throttle_pause=10,
        sleep=sleep_durations.append,
    )
    list(fetcher(iter([pa.record_batch({"url": ["0", "1", "2"]})])))
    assert sleep_durations == pytest.approx([5, 5, 10], abs=0.5)


def test_fetches_only_top_games_and_isolates_failures(spark, tmp_path):
    games = [
        {"game_id": game_id, "source_pos": 0, "peak_ccu": 9 - game_id}
        for game_id in range(6)
    ]
    service = HttpService(
        requests_per_second=1000,
        throttle_pause=0,
        transport=make_logging_transport(tmp_path / "log"),
    )
    responses_df = fetch_live_achievements(
        spark,
        write_inputs(tmp_path / "in", raw_games=games),
        "{game_id}",
        top=3,
        service=service,
    )
    for _ in range(2):
        assert_rows_equal(
            responses_df,
            [
                (0, "0", 200, "body 0", None),
                (1, "1", None, None, "timed out after 10 s"),
                (2, "2", 429, None, None),
            ],
        )
    assert sorted(game_id for game_id, _ in read_logged_requests(tmp_path / "log")) == [
        0,
        1,
        2,
    ]


def test_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    service = HttpService(
        requests_per_second=20,
        connections=4,
        transport=make_logging_transport(tmp_path / "log"),
    )
    ingest_responses(
        spark.range(10, 50).toDF("game_id"),
        service,
        str(tmp_path / "answers"),
        "{game_id}",
    )
    request_times = [ts for _, ts in read_logged_requests(tmp_path / "log")]
    assert len(request_times) == 40
    assert (
        max(request_times) - min(request_times)
        >= 0.98 * (40 - service.connections) / 20
    )


def test_restart_skips_already_ingested_games(spark, tmp_path, monkeypatch):
    service = HttpService(
        1000,
        throttle_pause=0,
        batch_seconds=0.01,
        transport=make_logging_transport(tmp_path / "log"),
    )
    ingest_args = (
        spark.range(30).toDF("game_id"),
        service,
        str(tmp_path / "answers"),
        "{game_id}",
    )
    crash_on_nth_call(monkeypatch, HttpService, "answer", 2)
    with pytest.raises(Stopped):
        ingest_responses(*ingest_args)
    assert 0 < len(read_logged_requests(tmp_path / "log")) < 30
    for _ in range(2):
        assert_rows_equal(
            ingest_responses(*ingest_args).select("game_id"), zip(range(30))
        )
    assert sorted(
        game_id for game_id, _ in read_logged_requests(tmp_path / "log")
    ) == list(range(30))


def test_no_requests_are_sent_during_429_backoff(spark, tmp_path):
    service = HttpService(transport=make_logging_transport(tmp_path / "log"))
    ingest_responses(
        spark.range(2, 8, numPartitions=1).toDF("game_id"),
        service,
        str(tmp_path / "answers"),
        "{game_id}",
    )
    request_times = dict(read_logged_requests(tmp_path / "log"))
    assert (
        min(
            ts - request_times[2]
            for ts in request_times.values()
            if ts > request_times[2]
        )
        >= 10
    )


def test_each_batch_reads_only_its_own_requests(spark, tmp_path, monkeypatch):
    original_answer = HttpService.answer
    input_row_counts = []

    def answer_spy(service, requests):
        input_row_counts.append(spark.read.parquet(*requests.inputFiles()).count())
        return original_answer(service, requests)

    monkeypatch.setattr(HttpService, "answer", answer_spy)
    service = HttpService(
        1000,
        throttle_pause=0,
        batch_seconds=0.01,
        transport=make_logging_transport(tmp_path / "log"),
    )
    ingest_responses(
        spark.range(30).toDF("game_id"), service, str(tmp_path / "answers"), "{game_id}"
    )
    assert len(input_row_counts) == 3 and sum(input_row_counts) == 30


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_forbidden(url, timeout):
        raise urllib.error.HTTPError(url, 403, "Forbidden", {}, io.BytesIO(b"no \xff"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_forbidden)
    assert http_get("https://stats.example.invalid/", 10) == (403, "no �")


def test_url_template_requires_game_id_placeholder(spark):
    with pytest.raises(ValueError, match="game_id"):
        build_request_url("https://stats.example.invalid/")


def test_enrich_top_games_selects_from_staged_fact_csv(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **small_store.INPUTS)
    fact_path = tmp_path / "fact.csv"
    with pytest.raises(FileNotFoundError):
        enrich_top_games(spark, data_dir, fact_csv=str(fact_path))

    fact_path.write_text(
        "game_id,date_id,peak_ccu\n20,,500\n30,1.0,900\n60,3.0,700\n10,2.0,500\n5,1.0,\n"
    )
    options = {"output_dir": str(tmp_path), "fact_csv": str(fact_path)}
    assert_rows_equal(
        enrich_top_games(spark, data_dir, top=3, **options), [(30, 18.12), (10, 0.0)]
    )
    all_scores_df = enrich_top_games(spark, data_dir, failure_score=None, **options)
    assert_rows_equal(all_scores_df, [(30, 18.12), (10, None), (20, 80.0), (5, None)])
