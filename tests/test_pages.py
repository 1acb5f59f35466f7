from __future__ import annotations

import json

from dimkeeper.queries.landing import page_validation, pull_paging_report
from dimkeeper.queries.quality import poison_entry_quarantine
from dimkeeper.queries.shredding import change_entries_shred, staged_entity_events
from dimkeeper.sources.lake import Lake
from tests.builders import (
    DataFolderBuilder,
    paged_body,
    collect_sorted_rows,
    make_user_entry,
)

REQUEST = {"customer_id": 1, "tenant_id": 2, "request_offset": 5}

# Synthetic response bodies, most deliberately malformed, mapped to (verdict, item count, next offset, has more).
BODIES = {
    '{"entries":[null,1,{}],"nextOffset":"9","hasMore":"yes"}': ("ok", 3, 9, True),
    ' {"nextOffset":null}\n': ("ok", 0, 5, False),
    '{"entries":{"a":1},"nextOffset":2}': ("ok", 0, 2, False),
    '[{"entries":[{}],"nextOffset":9}]': ("ok", 0, 5, False),
    "null": ("ok", 0, 5, False),
    **dict.fromkeys([None, "", " \t\r\n"], ("blank", 0, 5, False)),
    **dict.fromkeys(
        ['{"nextOffset":9.0}', '{"nextOffset":""}', '{"hasMore":"maybe"}'],
        ("bad_header", None, None, None),
    ),
    **dict.fromkeys(
        [
            *(
                '{"entries":[',
                "{} x",
                "{}{}",
                "{},{}",
                "{}]",
                "{}]}",
                '{"a":1},"b":2',
                '{"id":1}],"nextOffset":9}',
            ),
            *(
                "{'a':1}",
                '{"a":1,}',
                '{"a":NaN}',
                '{"a":01}',
                '{"a":"\t"}',
                "{a:1}",
                "/**/{}",
                "<html>",
            ),
            *(
                '{}],"x":[1',
                '{}],"seal":true} <html>',
                '{},{"_seal":"x"}],"x":[1',
                "{},null]} x",
                '{"entries":[1',
            ),
        ],
        ("bad_json", None, None, None),
    ),
}


def test_validates_bodies_strictly_and_quarantines_invalid_pages(spark, tmp_path):
    builder = DataFolderBuilder()
    for body in BODIES:
        builder.page("change_pages", body, **REQUEST)
    validation_rows = collect_sorted_rows(
        page_validation(spark, builder.write(tmp_path), f"{tmp_path}/lake")
    )

    assert dict(zip(BODIES, (row[3:] for row in validation_rows))) == BODIES
    quarantined = dict(
        collect_sorted_rows(
            Lake(spark, f"{tmp_path}/lake").read("page_quarantine"), "body", "verdict"
        )
    )
    assert quarantined == {
        body: verdict
        for body, (verdict, *_) in BODIES.items()
        if verdict.startswith("bad")
    }


def test_preserves_payload_values_of_any_json_type(spark, tmp_path):
    payloads = [
        '"text"',
        '"{\\"a\\":1}"',
        "5",
        "[1,null]",
        '{"a":"é😀","n":12345678901234567890.123456789}',
    ]
    payloads += ['{"z":"{","a":1}', r'{"z":"😀\\😀\"\\uD83D\n"}']
    body = (
        '{"entries":['
        + ",".join(f'{{"machine": {payload}, "human": null}}' for payload in payloads)
        + "]}"
    )
    entries_df = change_entries_shred(
        spark, DataFolderBuilder().page("change_pages", body, **REQUEST).write(tmp_path)
    )
    assert collect_sorted_rows(
        entries_df, "position", "machine_payload", "human_payload"
    ) == [(position, payload, None) for position, payload in enumerate(payloads)]


def test_quarantine_preserves_raw_entry(spark, tmp_path):
    entry_without_name = make_user_entry(2, "CREATE", 10)
    builder = (
        DataFolderBuilder()
        .cycle((1, 2, 3))
        .changes(
            1, 4, make_user_entry(1, "CREATE", 9, "fine"), entry_without_name, None
        )
    )
    poison_entry_quarantine(spark, builder.write(tmp_path), f"{tmp_path}/lake")
    quarantined = collect_sorted_rows(
        Lake(spark, f"{tmp_path}/lake").read("entry_quarantine"),
        "position",
        "reasons",
        "entry",
    )
    assert [
        (position, reasons, json.loads(raw_entry))
        for position, reasons, raw_entry in quarantined
    ] == [
        (1, ["missing_name"], entry_without_name),
        (2, ["missing_id", "missing_type", "missing_action"], None),
    ]


def test_unfinished_pull_at_page_limit_is_reported_as_capped(spark, tmp_path):
    builder = DataFolderBuilder()
    for tenant_id, num_pages in ((1, 10_000 - 1), (2, 10_000)):
        for offset in range(num_pages):
            request = {
                "customer_id": 1,
                "tenant_id": tenant_id,
                "request_offset": offset,
            }
            builder.page(
                "change_pages", paged_body([], offset + 1, has_more=True), **request
            )
    report_df = pull_paging_report(spark, builder.write(tmp_path))
    assert collect_sorted_rows(
        report_df, "tenant_id", "chain_breaks", "stop_reason"
    ) == [(1, 0, "unfinished"), (2, 0, "page_cap")]


def test_payload_field_name_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.dimkeeper.payloadField", "data")
    entry = make_user_entry(1, "CREATE", 9, "ignored") | {
        "data": {"id": 7, "email": "read"}
    }
    folder = DataFolderBuilder().changes(1, 2, entry).write(tmp_path)
    assert collect_sorted_rows(
        staged_entity_events(session, folder), "entity_id", "name"
    ) == [(7, "read")]
    assert collect_sorted_rows(
        change_entries_shred(session, folder), "machine_payload"
    ) == [('{"id":7,"email":"read"}',)]
