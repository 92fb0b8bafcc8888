"""Tests for raw line ingestion. All inputs are synthetic, and many are intentionally corrupt."""

from __future__ import annotations

import csv
import io
import json
import os
import random
import time

from courtledger import schemas
from courtledger.plans.quarantine import load_lines, route_lines
from courtledger.session import settings
from courtledger.sources import landed
from tests.league import SEASON, make_poll_row
from tests.support import frame, values

KEY_FIELDS_JSON = '"gameId": "007", "game_date": "2025-11-01"'


def make_box_json(fields: str) -> str:
    return f"{{{KEY_FIELDS_JSON}, {fields}}}"


def make_shot_csv(**cells: str) -> str:
    cells = {"game_id": "007", "game_date": "2025-11-01", **cells}
    return ",".join(cells.get(name, "") for name in schemas.SHOT_LINE.names)


def make_lines_df(spark, feed: str, lines):
    rows = [
        {"arrival_no": arrival_no, "feed": feed, "file_name": feed, "line_text": line}
        for arrival_no, line in enumerate(lines)
    ]
    return frame(spark, schemas.LANDED_LINES, rows + rows[:3])


def collect_rejection_reasons(spark, feed: str, lines) -> list[tuple]:
    return values(
        landed.validate_lines(make_lines_df(spark, feed, lines)), "line_text", "reason"
    )


def test_box_validation_reports_first_matching_rejection_reason(spark):
    cases = {
        f" {{{KEY_FIELDS_JSON}}} ": None,
        make_box_json(
            '"points": null, "extra": {"a": [1], "a": 2}, "POINTS": "x"'
        ): None,
        make_box_json('"points": "x", "points": 3'): None,
        make_box_json('"closing_mark": {"a": 1}'): None,
        make_box_json('"points": {"a": 1, "a": 2}, "points": 3'): None,
        make_box_json(
            r'"points": [{"}": {"\"": "{", "\"": 2}}], "points": 3, "minutes": "{"'
        ): None,
        make_box_json('"points": {"a": 1, "a": }, "points": 3'): "malformed",
        make_box_json('"points": 3') + " trailing": "malformed",
        make_box_json('"points": 3') + "]": "malformed",
        make_box_json('"points": 3') + ',{"closing_mark": 1}]': "malformed",
        make_box_json('"points": 3') * 2: "malformed",
        f"[{{{KEY_FIELDS_JSON}}}]": "malformed",
        "{" + KEY_FIELDS_JSON: "malformed",
        make_box_json('"points": 03'): "malformed",
        make_box_json("'points': 3"): "malformed",
        make_box_json('"fieldGoalsPercentage": NaN'): "malformed",
        "null": "malformed",
        "\t": "malformed",
        "<html>" + "busy " * 10_000: "malformed",
        make_box_json('"points": 3, "points": "x"'): "bad_value",
        make_box_json('"points": "3"'): "bad_value",
        make_box_json('"points": 3.0'): "bad_value",
        make_box_json('"points": true'): "bad_value",
        make_box_json('"points": 9223372036854775808'): "bad_value",
        make_box_json('"points": {"a": 1, "a": 2}'): "bad_value",
        make_box_json('"minutes": 12'): "bad_value",
        make_box_json('"firstName": ["A"]'): "bad_value",
        make_box_json('"fieldGoalsPercentage": "0.5"'): "bad_value",
        '{"gameId": 7, "game_date": "2025-11-01"}': "bad_value",
        '{"gameId": "7", "game_date": "2025-02-30"}': "bad_value",
        '{"gameId": "7", "game_date": "2025-1-5"}': "bad_value",
        '{"gameId": "7", "game_date": ""}': "bad_value",
        '{"points": "x"}': "bad_value",
        '{"gameid": "7", "game_date": "2025-11-01"}': "missing_key",
        '{"gameId": "7", "game_date": null}': "missing_key",
        "{}": "missing_key",
    }
    assert collect_rejection_reasons(spark, "box", [*cases, None, "", "   "]) == sorted(
        cases.items()
    )


def test_large_json_with_nested_duplicate_keys_parses_in_linear_time(spark):
    nested_json = "[" + ", ".join(['{"a": "b:", "a": {"points": 1}}'] * 35_000) + "]"
    lines = [
        make_box_json(f'"points": {nested_json}, "points": 7'),
        make_box_json(f'"extra": {nested_json}')[:-1],
    ]
    rows = [
        {"arrival_no": n, "feed": "box", "line_text": line}
        for n, line in enumerate(lines)
    ]
    start_time = time.monotonic()
    validated_df = landed.validate_box_lines(frame(spark, schemas.LANDED_LINES, rows))
    actual = values(validated_df, "reason", "points")
    assert actual == [(None, 7), ("malformed", None)]
    # A parser that copied the text for every token would take minutes.
    assert time.monotonic() - start_time < 30


def test_box_values_are_decoded_and_otherwise_unchanged(spark):
    line = make_box_json(
        r'"firstName": " Zo\u00eb \"Z\" ", "familyName": "", "personId": -9223372036854775808, '
        '"points": 1, "points": 2, "fieldGoalsPercentage": 1, "freeThrowsPercentage": 5e-1, '
        '"threePointersPercentage": 0.3333333333333333'
    )
    record = landed.box_records(
        landed.validate_box_lines(make_lines_df(spark, "box", [line]))
    ).first()
    assert (record.gameid, record.firstname, record.familyname) == (
        "007",
        ' Zoë "Z" ',
        "",
    )
    assert (record.personid, record.points, record.assists) == (-(2**63), 2, None)
    assert (record.fieldgoalspercentage, record.freethrowspercentage) == (1.0, 0.5)
    assert record.threepointerspercentage == 1 / 3


def test_shot_validation_reports_first_matching_rejection_reason(spark):
    cases = {
        make_shot_csv(loc_x="+5", loc_y='"-5"', period='""'): None,
        make_shot_csv(player_name='"' + 'x,""' * 10_000 + '"'): None,
        make_shot_csv() + ",": "malformed",
        make_shot_csv()[:-1]: "malformed",
        '"a",' * 20_000: "malformed",
        make_shot_csv(player_name='"open'): "malformed",
        make_shot_csv(player_name='"a"b'): "malformed",
        make_shot_csv(loc_x=" 5"): "bad_value",
        make_shot_csv(loc_x="5.0"): "bad_value",
        make_shot_csv(loc_x="٥"): "bad_value",
        make_shot_csv(loc_x="9223372036854775808"): "bad_value",
        make_shot_csv(game_date="01/11/2025"): "bad_value",
        make_shot_csv(game_id="", loc_x="left"): "bad_value",
        make_shot_csv(game_id='""'): "missing_key",
        make_shot_csv(game_date=""): "missing_key",
        make_shot_csv(game_id="", game_date=""): "missing_key",
    }
    assert collect_rejection_reasons(
        spark, "shots", [*cases, "GAME_ID,game_date", " "]
    ) == sorted(cases.items())


def test_shot_strings_round_trip_through_csv(spark):
    rng = random.Random(3)
    characters = 'a ,"\\#\t\n\r\0é\ufeff\uffff'
    samples = {
        "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(3000)
    }

    def encode_csv_field(text: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([text])
        return buffer.getvalue().removesuffix("\r\n")

    columns = ("game_id", "team_name", "season_type")
    lines = [
        make_shot_csv(**dict.fromkeys(columns, encode_csv_field(text)))
        for text in samples
    ]
    records_df = landed.shot_records(
        landed.validate_shot_lines(make_lines_df(spark, "shots", lines))
    )
    assert values(records_df, *columns) == sorted((text,) * 3 for text in samples)


def test_rejects_lines_from_unknown_feeds(spark):
    assert collect_rejection_reasons(spark, "Shots", ["GAME_ID,x", ""]) == [
        ("GAME_ID,x", "unknown_feed")
    ]


def write_landed_file(path, mtime: int, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    os.utime(path, (mtime, mtime))


def test_lines_are_numbered_in_arrival_order_across_file_splits(spark, tmp_path):
    write_landed_file(
        tmp_path / "z/first.jsonl",
        1,
        [make_box_json(f'"points": {n}') for n in range(1, 41)],
    )
    write_landed_file(
        tmp_path / "a/second.jsonl", 2, ["cut off", make_box_json('"points": 42')]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        records = values(
            landed.read_box_folder(spark, str(tmp_path)), "arrival_no", "points"
        )
    assert records == [(n, n) for n in [*range(1, 41), 42]]


def test_quarantine_job_routes_each_file_once(spark, warehouse, tmp_path):
    def route_folder():
        return route_lines(
            landed.read_text_folder(spark, f"{tmp_path}/in", "shots"), warehouse
        )

    write_landed_file(
        tmp_path / "in/1.csv",
        1,
        ["GAME_ID,game_date", make_shot_csv(), "bad", make_shot_csv()],
    )
    assert route_folder() == {"box_records": 0, "shot_records": 2, "quarantine": 1}
    write_landed_file(tmp_path / "in/2.csv", 2, [make_shot_csv()])
    assert route_folder() == {"box_records": 0, "shot_records": 1, "quarantine": 0}
    assert values(warehouse.read("quarantine"), "reason", "line_text") == [
        ("malformed", "bad")
    ]
    assert values(warehouse.read("shot_records")) == values(
        landed.read_shot_folder(spark, f"{tmp_path}/in")
    )


def test_ingests_all_lines_from_appended_overwritten_and_backdated_files(
    spark, warehouse, tmp_path
):
    def route_and_collect_shots():
        route_lines(
            landed.read_text_folder(spark, f"{tmp_path}/in", "shots"), warehouse
        )
        return values(warehouse.read("shot_records"), "arrival_no", "period")

    write_landed_file(tmp_path / "in/a.csv", 10, [make_shot_csv(period="1")])
    assert route_and_collect_shots() == [(1, 1)]
    write_landed_file(
        tmp_path / "in/a.csv",
        20,
        [make_shot_csv(period="1"), make_shot_csv(period="2"), "bad"],
    )
    assert route_and_collect_shots() == [(1, 1), (2, 2)]
    write_landed_file(
        tmp_path / "in/a.csv",
        30,
        [make_shot_csv(period="4"), make_shot_csv(period="2")],
    )
    write_landed_file(tmp_path / "in/old.csv", 1, [make_shot_csv(period="3")])
    assert route_and_collect_shots() == [(1, 1), (2, 2), (4, 3), (5, 4)]
    assert values(warehouse.read("quarantine"), "arrival_no", "line_text") == [
        (3, "bad")
    ]


def test_held_back_file_loads_after_correction(spark, landing, warehouse, tmp_path):
    def make_player_json(game_id: str, player_id: int) -> str:
        key_fields = {
            "gameId": game_id,
            "game_date": "2025-11-01",
            "personId": player_id,
        }
        return json.dumps(key_fields | {"teamTricode": "AAA", "minutes": "10:00"})

    def run_load():
        box_lines_df, shot_lines_df = (
            landed.read_text_folder(spark, f"{tmp_path}/{feed}", feed)
            for feed in ("box", "shots")
        )
        insert_counts = load_lines(
            box_lines_df.union(shot_lines_df), landing.feeds, warehouse, SEASON
        )
        return (
            insert_counts["box_scores"],
            insert_counts["shot_charts"],
            insert_counts["quarantine"],
        )

    landing.add("scoreboard_feed", make_poll_row("G1", 1), make_poll_row("G2", 1))
    shot_fields = {
        "team_id": "1",
        "season": SEASON.label,
        "season_type": "Regular Season",
    }
    write_landed_file(
        tmp_path / "shots/1.csv",
        1,
        [*(make_shot_csv(game_id=g, **shot_fields) for g in ("G1", "G2")), "bad"],
    )
    write_landed_file(tmp_path / "box/1.jsonl", 1, [make_player_json("G1", 1)])
    write_landed_file(
        tmp_path / "box/2.jsonl",
        2,
        [make_player_json("G2", 1), make_player_json("G2", 2)[:30]],
    )
    assert run_load() == (1, 1, 2)
    assert warehouse.read("held_back_files").first().file_name.endswith("2.jsonl")
    assert values(warehouse.read("failed_responses"), "game_id", "reason") == [
        ("G2", "malformed")
    ]
    assert run_load() == (0, 0, 0)
    write_landed_file(
        tmp_path / "box/2.jsonl",
        3,
        [make_player_json("G2", 1), make_player_json("G2", 2)],
    )
    assert run_load() == (2, 1, 0)
    assert warehouse.read("held_back_files").count() == 0
