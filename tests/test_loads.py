"""Loads of single runs and CSV files, with results worked out by hand. All rows are made up for these tests."""

import datetime as dt

import pytest

from marketfold.plans import queries as q
from marketfold.schemas import ASSET_FEED, BAR_FEED, BAR_TABLE
from marketfold.sources.csvio import read_csv, write_csv

UTC = dt.timezone.utc
DAYS = {1: "scheduled__2024-07-01T00:00:00+00:00", 2: "scheduled__2024-07-02T00:00:00+00:00"}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Two daily runs of two assets, and a manual run that restates the first day a month later."""
    folder = str(tmp_path_factory.mktemp("loads"))

    def asset(day, name, symbol, shortable):
        return ("bars_daily", DAYS[day], dt.datetime(2024, 7, day + 1, 1, tzinfo=UTC), f"id-{symbol}", "us_equity", "NYSE", symbol,
                name, "active", True, True, shortable, True, True, 1.0, None, 0.01, 25.0, ["a", "b"])

    def bar(job, run_id, fetched, symbol, day, close):
        return job, run_id, fetched, symbol, [(f"2024-07-0{day}T04:00:00Z", close, close, close, close, 10.0, 2.0, close)]

    at = {d: dt.datetime(2024, 7, d + 1, 1, tzinfo=UTC) for d in DAYS}
    assets = [asset(1, 'Quote " and, comma', "A", True), asset(1, " Blanks \nand lines ", "B", True),
              asset(2, "Renamed", "A", True), asset(2, " Blanks \nand lines ", "B", False)]
    bars = [bar("bars_daily", DAYS[1], at[1], "A", 1, 10.0), bar("bars_daily", DAYS[1], at[1], "B", 1, 20.0),
            bar("bars_daily", DAYS[2], at[2], "A", 2, 11.0), bar("bars_daily", DAYS[2], at[2], "B", 2, 21.0),
            bar("manual", "fix", dt.datetime(2024, 8, 9, tzinfo=UTC), "A", 1, 9.0),
            bar("manual", "fix", dt.datetime(2024, 8, 9, tzinfo=UTC), "B", 1, 19.0)]
    spark.createDataFrame(assets, ASSET_FEED).write.parquet(f"{folder}/asset_feed.parquet")
    spark.createDataFrame(bars, BAR_FEED).write.parquet(f"{folder}/bar_feed.parquet")
    return folder


def closes(df):
    return {(r.symbol, r.date.day): (r.close, r.insert_id, r.update_id) for r in df.collect()}


def test_assets_of_one_run_are_merged(spark, landing):
    rows = {r.symbol: r for r in q.upsert_assets(spark, landing, run_id=DAYS[2]).collect()}
    assert {s: (r.name, r.shortable, r.insert_id, r.update_id) for s, r in rows.items()} == {
        "A": ("Renamed", True, DAYS[1], DAYS[2]), "B": (" Blanks \nand lines ", False, DAYS[1], DAYS[2])}
    assert rows["A"].attributes == "['a', 'b']"


def test_staging_holds_the_universe_bars_of_the_run(spark, landing):
    # B can no longer be shorted on the second day, so only A's bar is staged.
    assert closes(q.staged_load(spark, landing, run_id=DAYS[2])) == {("A", 2): (11.0, DAYS[2], DAYS[2])}
    assert q.staged_load(spark, landing, run_id="never landed").collect() == []


def test_a_late_correction_replaces_the_stored_bar_and_replays_change_nothing(spark, landing):
    want = {("A", 1): (9.0, DAYS[1], "fix"), ("B", 1): (20.0, DAYS[1], DAYS[1]), ("A", 2): (11.0, DAYS[2], DAYS[2])}
    assert closes(q.catchup_stream(spark, landing)) == want
    assert closes(q.replay_and_corrections(spark, landing)) == want


def test_a_daily_run_does_not_see_later_ones(spark, landing):
    assert closes(q.daily_ingest(spark, landing, day="2024-07-01")) == {
        ("A", 1): (10.0, DAYS[1], DAYS[1]), ("B", 1): (20.0, DAYS[1], DAYS[1])}


def test_asset_names_survive_a_csv_file(spark, landing):
    rows = {r.symbol: r for r in q.csv_export(spark, landing, "bars_daily", DAYS[1]).collect()}
    assert {s: r.name for s, r in rows.items()} == {"A": 'Quote " and, comma', "B": " Blanks \nand lines "}
    assert rows["A"].insert_id == rows["A"].update_id == DAYS[1] and rows["A"].min_trade_increment is None


def test_a_malformed_row_fails_the_csv_load(spark, landing, tmp_path):
    loaded = q.csv_load(spark, landing, run_id=DAYS[1])
    assert closes(loaded) == {("A", 1): (10.0, DAYS[1], DAYS[1]), ("B", 1): (20.0, DAYS[1], DAYS[1])}
    path = str(tmp_path / "csv")
    write_csv(loaded, path)
    (tmp_path / "csv" / "bad.csv").write_text(",".join(loaded.columns) + "\nC,2024-07-01,not a price,1,1,1,1,1,1,r,r\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, path, BAR_TABLE).collect()


def test_asset_versions_follow_each_other(spark, landing):
    rows = {(r.symbol, r.valid_from): r for r in q.asset_history(spark, landing).collect()}
    assert len(rows) == 4
    for (symbol, start), r in rows.items():
        later = [b for s, b in rows if s == symbol and b > start]
        assert r.valid_to == (min(later) if later else None)
