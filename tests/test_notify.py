"""Tests for outbox delivery. The chat service and its URL are fake, so no network requests are made."""

import json
import urllib.error
import urllib.request
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from tests.support import bag
from wardlens.jobs.notify import deliver_outbox
from wardlens.plans.alerts import alert_rows
from wardlens.sources.outbox import Outbox
from wardlens.sources.webhook import webhook


def test_outbox_writes_one_payload_line_per_alert(spark, messy_hospital, tmp_path):
    alerts_df = alert_rows(spark, messy_hospital)
    outbox = Outbox(spark, str(tmp_path))
    assert outbox.post(alerts_df.limit(0)).isEmpty()
    messages = [row.message for row in outbox.post(alerts_df).collect()]
    lines = [
        line
        for part_file in tmp_path.glob("*/part-*")
        for line in part_file.read_bytes().splitlines()
    ]
    assert sorted(map(json.loads, lines), key=str) == sorted(
        ({"text": text} for text in messages), key=str
    )
    assert len(lines) == alerts_df.count()


def test_delivery_retries_failures_and_skips_delivered_or_rejected_messages(
    spark, worked_hospital, tmp_path, monkeypatch
):
    outbox_path, receipts_path, call_log_path = (
        str(tmp_path / name) for name in ("outbox", "receipts", "calls")
    )
    alerts_df = alert_rows(spark, worked_hospital)
    Outbox(spark, outbox_path).post(
        alerts_df.unionByName(alerts_df.filter("labevent_id = 2"))
    )

    def make_fake_webhook(statuses_by_lab: dict[int, list[int]]):
        def post(payload: str, idempotency_key: str) -> int:
            lab_id = int(payload.split("=")[1].split()[0])
            with open(call_log_path, "a") as call_log:
                call_log.write(f"{lab_id} {idempotency_key}\n")
            return statuses_by_lab[lab_id].pop(0)

        return post

    def deliver(statuses_by_lab: dict[int, list[int]], **options):
        receipts_df = deliver_outbox(
            spark,
            outbox_path,
            receipts_path,
            make_fake_webhook(statuses_by_lab),
            senders=2,
            pause_seconds=0,
            **options,
        )
        return bag(receipts_df.select("labevent_id", "copies", "attempts", "delivered"))

    flaky_statuses = {2: [200], 4: [429, 0, 200], 5: [500] * 4, 6: [403]}
    assert deliver(flaky_statuses) == bag(
        [(2, 2, 1, True), (4, 1, 3, True), (5, 1, 4, False), (6, 1, 1, False)]
    )
    delivered = [(2, 2, 1, True), (4, 1, 3, True), (5, 1, 1, True)]
    assert deliver({5: [200]}) == bag([*delivered, (6, 1, 1, False)])
    with monkeypatch.context() as patch:
        patch.delattr(Outbox, "read")
        assert deliver({}) == bag([*delivered, (6, 1, 1, False)])
    assert deliver({6: [204]}, resend_refused=True) == bag(
        [*delivered, (6, 1, 1, True)]
    )
    logged_calls = (tmp_path / "calls").read_text().splitlines()
    assert len(logged_calls) == 11 and len(set(logged_calls)) == 4


def test_webhook_posts_json(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return nullcontext(SimpleNamespace(status=200))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert webhook("https://chat.example/hook")('{"text":"é"}', "key-1") == 200
    (request,) = requests
    assert (request.method, request.full_url) == ("POST", "https://chat.example/hook")
    assert request.data == '{"text":"é"}'.encode()
    assert request.headers == {
        "Content-type": "application/json",
        "Idempotency-key": "key-1",
    }


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError("", 429, "", None, None), 429),
        (urllib.error.URLError("down"), 0),
        (TimeoutError(), 0),
    ],
)
def test_webhook_maps_errors_to_status_codes(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert webhook("https://chat.example/hook")("{}", "key-1") == status
