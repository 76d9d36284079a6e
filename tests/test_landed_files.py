"""Test importing raw JSON files. The malformed files are synthetic."""

import json
import os
from datetime import timezone

import pytest
from reeltally.plans.extraction.landed_files import import_files
from reeltally.schemas import PLAYLIST_PAGES, VIDEO_RESPONSES
from reeltally.sources.tables import Tables
from tests.helpers import day, make_timestamp, collect_sorted_rows

LANDED_AT = make_timestamp(5, 23 * 60)
PRETTY_JSON = (
    json.dumps(
        {"items": [{"id": "v😀", "snippet": {"channelId": "c"}}]},
        indent=2,
        ensure_ascii=False,
    )
    + "\r\n"
)


def write_landing_files(base_dir, contents):
    for relative_path, content in contents.items():
        path = base_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (0, LANDED_AT.replace(tzinfo=timezone.utc).timestamp()))
    return str(base_dir)


def test_import_is_idempotent_for_all_file_types(spark, sandbox, tmp_path):
    page = {
        "response_id": 1,
        "fetched_at": "2023-01-02T00:01:00",
        "playlist_id": "p",
        "page_token": "",
    }
    lines = [json.dumps(page | {"body": " {\n"})] * 2 + [
        '{"response_id": 2, "bo',
        "",
        '{"response_id": 3}',
    ]
    contents = {
        "watchlists/7.json": ' {"a":\n "é"} ',
        "watchlists/old/a b+c%.txt": "",
        "watchlists/.being-written": "{",
        "video_responses/plain.json": PRETTY_JSON,
        "video_responses/run_day=2023-01-01/channel_id=c&video_id=a%2Fb+c.json": b"<html>\xff",
        "video_responses/run_day=2023-01-01/response_id=9/video_id=empty.json": "",
        "video_responses/nothing.json": "",
        "playlist_pages/crawler.jsonl": "\n".join(lines),
        "playlist_pages/empty.jsonl": "",
    }
    source_dir = write_landing_files(tmp_path / "it's here", contents)
    for _ in range(2):
        import_files(spark, source_dir, sandbox.path, sandbox.quarantine)

    tables = Tables(spark, sandbox.path)
    assert collect_sorted_rows(
        tables.watchlists.selectExpr("watchlist_id = 7 AS numbered", "body")
    ) == [
        (False, ""),
        (True, contents["watchlists/7.json"]),
    ]
    assert collect_sorted_rows(
        tables.video_responses,
        "video_id",
        "channel_id",
        "run_day",
        "fetched_at",
        "body",
    ) == [
        ("a/b+c", "c", day(1), LANDED_AT, "<html>�"),
        ("empty", "", day(1), make_timestamp(1), ""),
        ("v😀", "c", day(5), LANDED_AT, PRETTY_JSON),
    ]
    assert collect_sorted_rows(tables.playlist_pages) == [
        (1, day(2), make_timestamp(2, 1), " {\n", "p", ""),
        (3, day(5), LANDED_AT, "", "", None),
    ]
    assert tables.channel_responses.isEmpty()
    assert collect_sorted_rows(sandbox.quarantine.files(PLAYLIST_PAGES).read()) == [
        ("crawler.jsonl", lines[2], "not_json")
    ]
    assert collect_sorted_rows(sandbox.quarantine.files(VIDEO_RESPONSES).read()) == [
        ("nothing.json", "", "undated")
    ]
