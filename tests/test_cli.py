import shutil

import pytest

from tests.hospitals import write_file
from tests.support import bag
from wardlens.cli import WEBHOOK_ENV_VAR, main
from wardlens.sources.outbox import Outbox


def test_query_prints_or_writes_results(spark, worked_hospital, tmp_path, capsys):
    main(["query", "missing_labs", worked_hospital])
    assert "|1 " in capsys.readouterr().out
    main(["query", "sepsis_24h", worked_hospital, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(1, 100, 10)]


def test_delivery_is_validated_and_loaded(spark, tmp_path, capsys):
    write_file(
        tmp_path / "in" / "d_labitems_1.csv",
        ["label,itemid,fluid,category", "Sodium,1,,"],
    )
    main(["check-delivery", str(tmp_path / "in")])
    main(["load", str(tmp_path / "in"), str(tmp_path / "bronze")])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|D_LABITEMS|reordered|1|" in stdout and "|D_LABITEMS|0|1|0|" in stdout


def test_stream_processes_available_files_and_stops(spark, worked_hospital, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{worked_hospital}/lab_feed.parquet", tmp_path / "feed")
    main(
        ["watch-alerts", str(tmp_path / "feed"), worked_hospital, str(tmp_path / "job")]
    )
    assert bag(
        Outbox(spark, str(tmp_path / "job" / "outbox")).read().select("labevent_id")
    ) == bag([(9,)])


def test_deliver_exits_when_webhook_is_not_configured(spark, monkeypatch):
    monkeypatch.delenv(WEBHOOK_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=WEBHOOK_ENV_VAR):
        main(["deliver", "outbox", "receipts"])
