"""Integration tests that run the pipeline through the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from railgauge.catalog import all_queries
from railgauge.cli import main
from railgauge.definitions import has_sql_definition
from railgauge.plans.feed_health import AUDITS
from railgauge.plans.marts import MARTS
from railgauge.sources.feeds import FEEDS
from railgauge.storage.gold import GoldZone
from railgauge.storage.silver import SilverZone
from tests.compare import assert_same_rows, run_reference_sql, records
from tests.samples import add_parquet_file, hourly, line, snapshot, utc


def run(command: str, **options: object) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def zones(spark, awkward_data, tmp_path_factory) -> dict[str, Path]:
    """Build the silver and gold zones from stored snapshots and return their paths."""
    root = tmp_path_factory.mktemp("zones")
    run("backfill-silver", data=awkward_data, silver=root / "silver", days="..")
    run("load-archive", data=awkward_data, silver=root / "silver", days="..")
    run("refresh-gold", silver=root / "silver", gold=root / "gold")
    return {"silver": root / "silver", "gold": root / "gold"}


def test_responses_are_landed_and_loaded_by_day(
    spark, awkward_data, bronze, silver, capsys
):
    run("land", data=awkward_data, bronze=bronze)
    assert "/year=2024/month=03/" in capsys.readouterr().out
    run("load-status", bronze=bronze, silver=silver, days="2024-03-31")
    assert list(json.loads(capsys.readouterr().out)["rows_per_day"]) == ["2024-03-31"]
    run(
        "load-weather",
        bronze=bronze,
        silver=silver,
        days="..",
        as_of="2024-03-01T00:00Z",
    )
    assert json.loads(capsys.readouterr().out)["rows_per_day"] == {}
    run("gate", bronze=bronze, silver=silver, days="2024-03-30..2024-03-31")
    assert "missing_feeds" in capsys.readouterr().out
    run("check", silver=silver)
    assert "severity_range" in capsys.readouterr().out


def test_audits_cover_requested_date_range(spark, awkward_data, tmp_path):
    def read_audit(name: str):
        return spark.read.parquet(str(tmp_path / name))

    run("audit", data=awkward_data, out=tmp_path)
    for name in filter(has_sql_definition, AUDITS):
        assert_same_rows(read_audit(name), run_reference_sql(name, awkward_data))

    run("audit", data=awkward_data, out=tmp_path, days="2024-03-31")
    date_columns = {
        "fetch_retry_summary": "run_date",
        "weather_array_audit": "partition_date",
    }
    for name, column in date_columns.items():
        assert set(records(read_audit(name), column)) == {(date(2024, 3, 31),)}


def test_marts_from_stored_gold_match_reference_sql(spark, awkward_data, zones):
    run("marts", **zones)
    gold = GoldZone(spark, str(zones["gold"]))
    for name in MARTS:
        mart_df = spark.read.parquet(gold.mart_path(name))
        assert_same_rows(mart_df, run_reference_sql(name, awkward_data))


@pytest.mark.parametrize("command", ["refresh-gold", "marts"])
def test_missing_input_root_does_not_truncate_gold(spark, zones, command):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run(command, silver=zones["silver"] / "mistyped", gold=zones["gold"])
    assert not GoldZone(spark, str(zones["gold"])).city_daily.read().isEmpty()


def test_current_statuses_are_merged_from_silver(spark, awkward_data, zones):
    run("merge-current", **zones, days="..")
    merged_df = spark.read.parquet(str(zones["gold"] / "marts/current_line_status"))
    expected = run_reference_sql("current_line_status_merge", awkward_data)
    assert_same_rows(merged_df.drop("city_bucket"), expected)


def test_model_training_and_scoring_write_outputs(spark, awkward_data, zones, tmp_path):
    cutoff = "2024-03-31T00:00Z"
    run("train-risk", gold=zones["gold"], model=tmp_path / "risk", cut=cutoff)
    run("train-duration", gold=zones["gold"], model=tmp_path / "duration", cut=cutoff)
    run("train-next-hour", **zones, model=tmp_path / "next-hour", cut=cutoff)
    causes_dir = tmp_path / "causes"
    run(
        "train-cause",
        silver=zones["silver"],
        model=tmp_path / "cause",
        out=causes_dir,
        cut=cutoff,
    )
    assert len(list(tmp_path.glob("*/metrics.json"))) == 4
    scores_dir = str(tmp_path / "scores")
    run(
        "score-risk",
        silver=zones["silver"],
        model=tmp_path / "risk",
        out=scores_dir,
        clock=cutoff,
    )
    assert spark.read.parquet(scores_dir).filter("probability > 0").count()


def test_scoring_includes_snapshots_from_other_date_partitions(
    spark, zones, tmp_path, silver
):
    snapshot_ts = "2024-03-30T23:00"
    partition_ts = utc("2024-02-01")
    cutoff = "2024-03-31T00:00Z"
    for feed, payload in zip(
        FEEDS, ([line("a", "10")], [], hourly(snapshot_ts, 2)), strict=True
    ):
        add_parquet_file(
            tmp_path,
            feed.snapshot_table,
            [snapshot(1, snapshot_ts, payload, folder_hour=partition_ts)],
        )
    run("backfill-silver", data=tmp_path, silver=silver, days="..")
    run("train-risk", gold=zones["gold"], model=tmp_path / "risk", cut=cutoff)
    run(
        "score-risk",
        silver=silver,
        model=tmp_path / "risk",
        out=tmp_path / "scores",
        clock=cutoff,
    )
    assert records(spark.read.parquet(str(tmp_path / "scores")), "line_id") == [("a",)]


def test_audits_and_queries_have_no_implicit_end_date(spark, tmp_path):
    forecast = hourly("2031-06-01", 1, precipitation=[-5])
    add_parquet_file(
        tmp_path, FEEDS.forecast.snapshot_table, [snapshot(1, "2031-06-01", forecast)]
    )
    run("audit", data=tmp_path, out=tmp_path, audits="weather_suspect_values")
    run("query", name="weather_hour_latest", data=tmp_path, out=tmp_path / "latest")
    for name in ("weather_suspect_values", "latest"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 1


def test_incremental_restatement_matches_full_reload(spark, tmp_path, silver):
    def make_snapshot_version(version: int, day: str, landed_at: str) -> dict:
        return snapshot(
            version, day, [line("a", str(version))], landed_at=utc(landed_at)
        )

    initial = [
        make_snapshot_version(1, "2024-06-01", "2024-06-01"),
        make_snapshot_version(2, "2024-06-01", "2024-06-02"),
    ]
    add_parquet_file(
        tmp_path,
        "status_snapshots",
        [*initial, make_snapshot_version(3, "2024-06-03", "2024-06-03")],
    )
    run("restate", data=tmp_path, silver=silver)
    add_parquet_file(
        tmp_path,
        "status_snapshots",
        [make_snapshot_version(4, "2024-06-03", "2024-06-09")],
    )
    run("restate", data=tmp_path, silver=silver, loaded_at="2024-06-05T00:00Z")
    assert records(SilverZone(spark, silver).status.read(), "severity") == [(2,), (4,)]


def test_query_writes_results_and_fails_if_output_exists(spark, awkward_data, tmp_path):
    out_dir = str(tmp_path / "gaps")
    run("query", name="feed_gaps", data=awkward_data, out=out_dir)
    assert_same_rows(
        spark.read.parquet(out_dir), run_reference_sql("feed_gaps", awkward_data)
    )
    with pytest.raises(Exception, match="already exists"):
        run("query", name="feed_gaps", data=awkward_data, out=out_dir)


def test_every_query_is_listed_and_documented(capsys):
    run("queries")
    descriptions = dict(
        entry.split(": ", 1) for entry in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
    assert all(description.endswith(".") for description in descriptions.values())
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert [name for name in descriptions if f"`{name}`" not in docs] == []


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"days": "2024-03-31", "as_of": "2024-03-31T12:00"}, "needs Z or an offset"),
        ({"days": "2024-03-31..2024-03-01"}, "before it starts"),
        ({"days": "..", "rules": "rain=4"}, "one of normal_severity"),
        ({"days": "..", "feeds": "forecast"}, "expected NAME=VALUE"),
        ({"days": "..", "feeds": "forecast=transit"}, "invalid feed_folders"),
        ({}, "required: --days"),
    ],
)
def test_rejects_invalid_options(capsys, options, complaint):
    with pytest.raises(SystemExit):
        run("load-weather", bronze="bronze", silver="silver", **options)
    assert complaint in capsys.readouterr().err
