"""End-to-end tests for the ingest, load and daily jobs, using a fake data source backed by local files."""

import json
import os
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from series_lake import cli, schemas
from series_lake.functions.times import to_naive_utc
from series_lake.plans import daily, load, refresh
from series_lake.plans.api_snapshot import snapshot_apis
from series_lake.plans.housekeeping import archive_series_files, build_inventory
from series_lake.plans.mirror import MirrorOptions, mirror_directories
from series_lake.plans.sync import read_file_list, sync_directories
from series_lake.sources.listing import list_objects
from series_lake.sources.web import LiveWebClient, http_get
from tests.support import (
    assert_same_rows,
    make_df,
    january,
    key,
    read_files,
    write_files,
)

HISTORY_TEXT = "series_id year period value\r\nA 2019 Q01 1\rA 2020 Q01 2\nB 2019 Q01 -"
POPULATION_JSON = '{"data": [\n  {"Year": 2019, "Population": 1000}\n]}'
# Disable sleeping, and route bodies larger than two bytes through the large-file code path.
WEB_CLIENT = LiveWebClient(connections=2, sleep=lambda seconds: None, max_row_bytes=2)


class FakeDataSource:
    """Serve directory listings and API responses from a local folder."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.rows = {}

    def publish(self, feed, files, also_listed=""):
        write_files(
            self.folder / feed, {"index.html": " ".join([*files, also_listed]), **files}
        )
        self.rows[feed] = (
            f"{feed}/",
            "directory",
            (self.folder / feed / "index.html").as_uri(),
            None,
        )

    def answer(self, feed, document):
        if document is not None:
            write_files(self.folder, {feed: document})
        self.rows[feed] = (f"{feed}/", "api", (self.folder / feed).as_uri(), None)

    @property
    def feeds(self):
        return make_df(self.spark, self.rows.values(), schemas.FEEDS)


@pytest.fixture
def office(spark, tmp_path):
    return FakeDataSource(spark, tmp_path / "web")


def make_run_timestamp(day):
    return datetime(2026, 1, day, 6)


def read_manifest_paths(spark, lake):
    return sorted(
        row.source_path for row in lake.manifest_table(spark).read().collect()
    )


def test_mirror_lands_only_complete_feeds_and_overwrites_on_rerun(spark, office, lake):
    lake = replace(lake, env="test")
    office.publish("good", {"pr.b": b"\xff\r\n", "pr.a": b""})
    office.publish("broken", {"pr.a": b"fetched"}, also_listed="pr.absent")
    office.publish("empty", {})
    result_df = mirror_directories(office.feeds, january(4), lake, WEB_CLIENT)

    keys = [key("good", 4, "pr.a"), key("good", 4, "pr.b")]
    assert_same_rows(
        result_df,
        [
            ("good/", january(4), "ok", "test", 2, 3, ",".join(keys)),
            ("broken/", january(4), "failed", "test", 0, 0, ""),
            ("empty/", january(4), "ok", "test", 0, 0, ""),
        ],
    )
    assert read_files(lake.landing) == {keys[0]: b"", keys[1]: b"\xff\r\n"}

    office.publish("good", {"pr.b": b"new", "pr.a": b""})
    rerun_at = to_naive_utc()
    mirror_directories(office.feeds, january(4), lake, WEB_CLIENT)
    assert read_files(lake.landing) == {keys[0]: b"", keys[1]: b"new"}
    entries = lake.manifest_table(spark).read().drop("seq").collect()
    assert_same_rows(
        [entry[:-1] for entry in entries],
        [
            (f"lake://landing-test/{object_key}", "SUCCESS", "directory_mirror", "test")
            for object_key in keys
        ],
    )
    assert all(
        rerun_at < datetime.fromisoformat(entry.updated_at) < to_naive_utc()
        for entry in entries
    )


def test_keys_are_stored_verbatim_and_unstorable_key_fails_only_its_feed(spark, lake):
    def fake_get(url, headers, timeout_s):
        return 200, [b'"pr.a"']

    valid = ["côte d", "漢" * 30]
    invalid = ["漢" * 90, "nul\0"]
    rows = [
        (f"{feed}/", kind, "https://a.example/", None)
        for feed in valid + invalid
        for kind in ("directory", "api")
    ]
    feeds_df = make_df(spark, rows, schemas.FEEDS)
    client = LiveWebClient(1, fake_get)
    for job, failure_status in (
        (mirror_directories, "failed"),
        (snapshot_apis, "unstorable_key"),
    ):
        expected = [
            (f"{feed}/", "ok" if feed in valid else failure_status)
            for feed in valid + invalid
        ]
        assert_same_rows(
            job(feeds_df, january(4), lake, client).select("feed", "status"), expected
        )
    assert set(read_files(lake.landing)) == {
        key(f, 4, name) for f in valid for name in ("pr.a", "population.json")
    }


def test_file_removed_upstream_stays_in_landing_and_manifest_after_rerun(
    spark, office, lake
):
    office.publish("f", {"pr.a": "1", "pr.b": "1"})
    mirror_directories(office.feeds, january(4), lake, WEB_CLIENT)
    office.publish("f", {"pr.a": "2"})
    assert (
        mirror_directories(office.feeds, january(4), lake, WEB_CLIENT).first().n_files
        == 1
    )
    assert read_files(lake.landing) == {
        key("f", 4, "pr.a"): b"2",
        key("f", 4, "pr.b"): b"1",
    }
    updated_entry, removed_entry = (
        lake.manifest_table(spark).read().orderBy("source_path").collect()
    )
    assert updated_entry.seq > removed_entry.seq


def test_valid_json_lands_and_loads_with_deep_nesting_or_long_tokens(
    spark, office, lake
):
    extra_fields = {
        "deep": '"x": ' + '[{"a":' * 3000 + '"]"' + "}]" * 3000,
        "digits": '"x": ' + "7" * 1100,
        "name": f'"{"n" * 60_000}": 1',
    }
    for feed, field in extra_fields.items():
        office.answer(
            feed,
            f'{{{field}, "Year": 2019.99999999999999999, "Population": 9007199254740993.0}}',
        )
    office.answer("broken", "[" * 3000 + "]" * 2999)
    succeeded_df = snapshot_apis(office.feeds, january(4), lake, WEB_CLIENT).filter(
        "status = 'ok'"
    )
    assert_same_rows(
        succeeded_df.select("feed"), [(f"{feed}/",) for feed in extra_fields]
    )
    load_result = load.load_population(list_objects(spark, lake.landing), lake)
    assert_same_rows(
        load_result.rows,
        [(f"{feed}/", 2019, 9007199254740993) for feed in extra_fields],
    )


def test_json_lines_records_are_parsed_independently(spark, lake):
    flat = '{"Year": 1, "population": "10"}\r\n \t\n{"Year": 2\r[{"Year": 3}, null, [4]]\n[]\n7'
    wrapped = '{"Year": 1}\nbroken\n[{"data": [{"Year": 2, "Population": 20}, 5]}]\n{"data": null}'
    write_files(
        lake.landing,
        {
            key("flat", 1, "population.json"): flat,
            key("wrapped", 1, "population.json"): wrapped,
        },
    )
    expected = [
        ("flat/", 1, 1, 10),
        ("flat/", 4, 3, None),
        *(("flat/", line, None, None) for line in (3, 4, 4, 6)),
    ]
    expected += [("wrapped/", 3, 2, 20), ("wrapped/", 3, None, None)]
    assert_same_rows(
        load.load_population_lines(list_objects(spark, lake.landing), lake).rows,
        expected,
    )


def test_code_files_load_from_latest_snapshot_with_per_file_headers(
    spark, lake, either_range_size
):
    files = {
        key("f", 1, "pr.old"): "code\ttext\n1\told",
        key(
            "f", 2, "pr.class"
        ): 'code\t text \t\r\n 3 \t"a"\tb\tignored\r \t\n\tonly\n4',
        key("f", 2, "pr.data.0.Current"): "code\ttext\n1\tdata",
        key("f", 2, "pr.txt"): "prose\n1\t2",
        key("f", 2, "pr.latin"): b"code\ttext\n1\tfine\n2\tcaf\xe9",
    }
    write_files(lake.landing, files)
    cells = [
        (2, 2, "3", "text", '"a"'),
        (2, 3, "3", None, "b"),
        (4, 2, None, "text", "only"),
        (4, 3, None, None, None),
    ]
    cells += [(5, 2, "4", "text", None), (5, 3, "4", None, None)]
    result_df = load.load_code_files(list_objects(spark, lake.landing), lake)
    assert_same_rows(
        result_df, [("f/", january(2), "pr.class", *cell) for cell in cells]
    )


def test_mirror_sends_custom_headers_and_uses_listing_and_download_timeouts(
    spark, lake
):
    def fake_get(url, headers, timeout_s):
        request_info = f"{headers['User-Agent']}_{timeout_s}"
        return 200, [
            (f"pr.{request_info}" if url.endswith("/") else request_info).encode()
        ]

    feeds_df = make_df(
        spark, [("f/", "directory", "https://a.example/", None)], schemas.FEEDS
    )
    options = MirrorOptions(headers={"User-Agent": "tester"})
    mirror_directories(
        feeds_df,
        january(4),
        replace(lake, manifest=None),
        LiveWebClient(1, fake_get),
        options,
    )
    assert read_files(lake.landing) == {key("f", 4, "pr.tester_30"): b"tester_60"}


def test_mirror_recovers_from_worker_crash_during_download(office, lake, tmp_path):
    def get_with_one_crash(url, headers, timeout_s):
        if url.endswith("pr.5") and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        return http_get(url, headers, timeout_s)

    files = {f"pr.{i}": bytes([i]) for i in range(9)}
    office.publish("f", files)
    result_df = mirror_directories(
        office.feeds, january(4), lake, LiveWebClient(2, get_with_one_crash)
    )
    assert (tmp_path / "died").exists()
    assert_same_rows(result_df.select("status", "n_files"), [("ok", 9)])
    assert read_files(lake.landing) == {
        key("f", 4, name): body for name, body in files.items()
    }


def test_snapshot_lands_only_valid_json_and_tolerates_manifest_write_failure(
    office, lake, caplog
):
    write_files(
        Path(lake.manifest).parent, {"manifest": "a file in place of the folder"}
    )
    office.answer("good", b'{\n "name": "caf\xe9"\n}')
    office.answer("cut", POPULATION_JSON[:-1])
    office.answer("gone", None)
    result_df = snapshot_apis(office.feeds, january(4), lake, WEB_CLIENT)

    expected_key = key("good", 4, "population.json")
    assert_same_rows(
        result_df.select("feed", "status", "object_key"),
        [
            ("good/", "ok", expected_key),
            ("cut/", "invalid_json", None),
            ("gone/", "fetch_failed", None),
        ],
    )
    ((actual_key, content),) = read_files(lake.landing).items()
    assert actual_key == expected_key and b"\n" not in content
    assert json.loads(content) == {"name": "caf\ufffd"}
    assert "could not record" in caplog.text


def test_sync_stores_each_version_once_and_skips_days_with_failed_fetches(
    spark, office, lake
):
    def run_sync(day):
        changes_df = sync_directories(office.feeds, january(day), lake, WEB_CLIENT)
        return changes_df.select("name", "change", "stored_key")

    office.publish("f", {"pr.same": "1", "pr.edit": "1", "pr.gone": "1"})
    run_sync(4)
    office.publish("f", {"pr.same": "2"}, also_listed="pr.absent")
    assert run_sync(5).isEmpty()

    office.publish("f", {"pr.same": "1", "pr.edit": "large", "pr.new": ""})
    expected = [
        ("pr.same", "unchanged", key("f", 4, "pr.same")),
        ("pr.edit", "changed", key("f", 6, "pr.edit")),
        ("pr.new", "added", key("f", 6, "pr.new")),
        ("pr.gone", "removed", None),
    ]
    assert_same_rows(run_sync(6), expected)
    inodes = {
        name: Path(lake.landing, name).stat().st_ino
        for name in read_files(lake.landing)
    }
    assert len(inodes) == 5

    assert_same_rows(run_sync(6), expected)
    assert {name: Path(lake.landing, name).stat().st_ino for name in inodes} == inodes
    current_df = read_file_list(spark, lake).select("stored_key")
    assert_same_rows(
        current_df, [(stored_key,) for _, _, stored_key in expected if stored_key]
    )


def test_inventory_excludes_marker_and_checksum_files(spark, lake):
    write_files(
        lake.landing,
        dict.fromkeys(["a/x", "a/_SUCCESS", "a/.x.crc", "a/_temporary/0/y"], ""),
    )
    assert_same_rows(
        build_inventory(spark, lake).drop("last_modified"), [("a/x", 0, None)]
    )


def test_archive_overwrites_only_requested_dates(spark, lake):
    write_files(lake.landing, {key("f", 1): "first", key("f", 2): "first\ntry"})
    archive_series_files(spark, lake)
    write_files(lake.landing, {key("f", day): "second" for day in (1, 2, 3)})
    assert_same_rows(
        archive_series_files(spark, lake, since=january(2)),
        [
            (key("f", 1), 1, "first"),
            (key("f", 2), 1, "second"),
            (key("f", 3), 1, "second"),
        ],
    )


def test_load_reports_skipped_feeds(spark, lake, caplog):
    files = {
        key("good", 2): HISTORY_TEXT,
        key("aborted", 1): HISTORY_TEXT,
        key("aborted", 2, "pr.class"): "",
        "undated/ingest_dt=latest/pr.data.1.AllData": HISTORY_TEXT,
        key("api", 2, "population.json"): POPULATION_JSON,
        key("cut", 1, "population.json"): POPULATION_JSON,
        key("cut", 2, "population.json"): "",
    }
    write_files(lake.landing, files)
    inventory_df = list_objects(spark, lake.landing)

    series_result = load.load_observations(inventory_df, lake)
    assert_same_rows(
        series_result.rows.select("feed", "year"),
        [("good/", y) for y in (2019, 2020, 2019)],
    )
    assert_same_rows(
        series_result.skipped,
        [("aborted/", "missing_file"), ("undated/", "no_dated_folder")],
    )
    population_result = load.load_population(inventory_df, lake)
    assert_same_rows(population_result.rows, [("api/", 2019, 1000)])
    assert_same_rows(population_result.skipped, [("cut/", "invalid_document")])
    assert "aborted/ (missing_file)" in caplog.text


def test_refresh_raises_on_empty_landing_root_and_reports_missing_population(
    spark, lake
):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_reports(spark, lake, january(3))
    assert not Path(lake.processed).exists()

    write_files(lake.landing, {key("stats", 2): "A 2019 Q01 1"})
    reports = refresh.refresh_reports(spark, lake, january(3))
    assert_same_rows(reports.joined, [("A", "Q01", 2019, 1.0, None)])
    assert_same_rows(reports.skipped, [("landing/population/", "no_dated_folder")])


def test_daily_job_over_three_days_with_a_restart(spark, office, lake, monkeypatch):
    office.publish("stats", {"pr.data.1.AllData": HISTORY_TEXT})
    office.publish("flaky", {"pr.data.1.AllData": "C 2019 Q01 3"})
    office.answer("landing/population", POPULATION_JSON)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_report", raise_interrupted)
        daily.run_daily_pipeline(office.feeds, lake, WEB_CLIENT, make_run_timestamp(4))
    state_before_restart = read_files(lake.landing), read_manifest_paths(spark, lake)
    local_run_time = datetime(2026, 1, 3, 23, tzinfo=timezone(timedelta(hours=-8)))
    first_reports = daily.run_daily_pipeline(
        office.feeds, lake, WEB_CLIENT, local_run_time, single_file=True
    ).reports
    assert (
        read_files(lake.landing),
        read_manifest_paths(spark, lake),
    ) == state_before_restart
    assert len(state_before_restart[1]) == 3
    assert_same_rows(
        first_reports.best_year, [("A", 2020, 2.0), ("B", 2019, None), ("C", 2019, 3.0)]
    )
    assert_same_rows(
        first_reports.joined.select("year", "population"),
        [(2019, 1000)] * 3 + [(2020, None)],
    )
    assert first_reports.joined.count() == 4
    first_report_files = read_files(Path(lake.reports, "run_date=2026-01-04"))
    assert len([name for name in first_report_files if name.endswith(".csv")]) == 2

    office.publish("stats", {"pr.data.1.AllData": "A 2019 Q01 1"})
    office.publish("flaky", {}, also_listed="pr.absent")
    second_run = daily.run_daily_pipeline(
        office.feeds, lake, WEB_CLIENT, make_run_timestamp(5)
    )
    assert_same_rows(second_run.failed, [("flaky/", "failed")])
    assert_same_rows(second_run.reports.best_year, [("A", 2019, 1.0), ("C", 2019, 3.0)])
    assert not Path(lake.table("observations"), "year=2020").exists()
    assert read_files(Path(lake.reports, "run_date=2026-01-04")) == first_report_files

    office.answer("landing/population", "<html>down</html>")
    with pytest.raises(daily.PopulationIngestFailed):
        daily.run_daily_pipeline(office.feeds, lake, WEB_CLIENT, make_run_timestamp(6))
    assert key("stats", 6) in read_files(lake.landing)
    assert not Path(lake.reports, "run_date=2026-01-06").exists()


def test_cli_runs_daily_job_and_prints_results(office, tmp_path, capsys):
    office.publish("stats", {"pr.data.1.AllData": "SERIES7 2019 Q01 41.5"})
    office.answer("landing/population", POPULATION_JSON)
    csv_lines = [
        "feed,kind,url,population_feed",
        *(",".join(row[:3]) + "," for row in office.rows.values()),
    ]
    write_files(tmp_path, {"feeds.csv": "\n".join(csv_lines)})
    path_args = [
        "--root",
        str(tmp_path / "lake"),
        "--reports",
        str(tmp_path / "public"),
    ]
    feed_args = ["--feeds", f"{tmp_path}/feeds.csv"]

    assert cli.main(["daily", *path_args, *feed_args, "--now", "2026-01-04"]) == 0
    assert (tmp_path / "public" / "run_date=2026-01-04" / "report_joined.csv").is_dir()
    for command in (["review", *path_args], ["report", "report_joined", *path_args]):
        capsys.readouterr()
        assert cli.main(command) == 0
        stdout = capsys.readouterr().out
        assert "SERIES7" in stdout and "41.5" in stdout and "1000" in stdout

    write_files(tmp_path / "lake" / "raw", {key("stats", 4, "by hand"): ""})
    os.utime(tmp_path / "lake" / "raw" / key("stats", 4, "by hand"), (0, 1_767_500_000))
    for command, expect_unrecorded in (
        (["health"], True),
        (["repair"], False),
        (["health"], False),
    ):
        assert (
            cli.main(
                [*command, *path_args, *(feed_args if command == ["health"] else [])]
            )
            == 0
        )
        stdout = capsys.readouterr().out
        assert (
            "unrecorded" in stdout
        ) == expect_unrecorded and "outdated" not in stdout


def test_cli_replays_individual_steps_and_runs_queries(
    spark, data_root, tmp_path, capsys
):
    data_dir = data_root / "sf0.001"
    common_args = ["--root", str(tmp_path / "lake"), "--now", "2026-01-04"]
    replay_args = [
        "--feeds",
        f"{data_dir}/feeds.parquet",
        "--replay",
        f"{data_dir}/http_responses.parquet",
    ]
    expected_by_command = {
        "sync": "added",
        "mirror": "n_files",
        "snapshot": "population.json",
    }
    for command, expected_text in expected_by_command.items():
        assert cli.main([command, *common_args, *replay_args]) == 0
        assert expected_text in capsys.readouterr().out
    assert cli.main(["refresh", *common_args, "--single-file"]) == 0
    assert (
        len(list(tmp_path.glob("lake/analytics/reports/run_date=2026-01-04/*/*.csv")))
        == 2
    )
    assert cli.main(["daily", *common_args, *replay_args, "--now", "2030-01-01"]) == 1

    output_path = str(tmp_path / "preview")
    assert (
        cli.main(
            [
                "query",
                "preview_observations",
                "--data-dir",
                str(data_dir),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5
