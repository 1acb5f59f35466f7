from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from dimkeeper.functions.times import iso_text, millis_between, utc_day, utc_hour_of_day
from dimkeeper.functions.values import as_type

CONVERSIONS = {
    "bigint": {
        "7": 7,
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", " 7", "7\n", "7.0", "1e3", "1_000", "٧", "", "x"]
        ),
    },
    "int": {"7": 7, "2147483648": None},
    "boolean": {
        **dict.fromkeys(["true", "T", "Yes", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys([" true", "on", "2", ""]),
    },
    "decimal(12,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e3": Decimal(1000),
        ".5": Decimal("0.5"),
        "1e-400": Decimal(0),
        **dict.fromkeys(["9999999999.995", "1e400", "1e2147483647", "NaN", " 1", "1d"]),
    },
    "double": {"1.5": 1.5, "Infinity": None},
    "date": {"2026-03-01": date(2026, 3, 1), "2026-02-30": None, "2026-03": None},
    "timestamp": {
        "2026-03-01T10:00:00Z": datetime(2026, 3, 1, 10, tzinfo=UTC),
        "2026-03-01T10:00Z": datetime(2026, 3, 1, 10, tzinfo=UTC),
        "2026-03-01T10:00:00.123456789+05:30": datetime(
            2026, 3, 1, 4, 30, 0, 123456, tzinfo=UTC
        ),
        "2026-03-01T10:00:00-02": datetime(2026, 3, 1, 12, tzinfo=UTC),
        **dict.fromkeys(
            [
                "2026-03-01T10:00:00",
                "2026-03-01",
                "2026-02-30T10:00:00Z",
                "2026-03-01T10h",
                "now",
            ]
        ),
    },
}


@pytest.mark.parametrize("type_name", CONVERSIONS)
def test_string_casts_are_strict_and_return_null_for_invalid_input(
    cluster_like, type_name
):
    input_df = cluster_like.createDataFrame(
        pa.table({"text": list(CONVERSIONS[type_name])})
    )
    converted = (
        input_df.selectExpr("text", f"{as_type('text', type_name)} AS value")
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(converted["text"], converted["value"])) == CONVERSIONS[type_name]


def test_datetime_functions_ignore_session_time_zone(cluster_like):
    early_morning = "TIMESTAMP '2026-03-08T02:30:00.250Z'"
    pre_epoch = "TIMESTAMP '1969-12-31T23:59:59Z'"
    columns = [
        func(ts)
        for ts in (early_morning, pre_epoch)
        for func in (utc_day, utc_hour_of_day, iso_text)
    ]
    assert tuple(cluster_like.range(1).selectExpr(*columns).first()) == (
        *(date(2026, 3, 8), 2, "2026-03-08T02:30:00.25Z"),
        *(date(1969, 12, 31), 23, "1969-12-31T23:59:59Z"),
    )


def test_millis_between_floors_positive_and_negative_durations(spark):
    durations = [
        millis_between("timestamp_micros(0)", f"timestamp_micros({micros})")
        for micros in (1999, -1, -1000)
    ]
    assert tuple(spark.range(1).selectExpr(*durations).first()) == (1, -1, -1)
