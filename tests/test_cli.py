from __future__ import annotations

import pytest

from dimkeeper.cli import main
from dimkeeper.declarations import DeclarationError
from dimkeeper.sources.lake import Lake
from tests.builders import (
    DataFolderBuilder,
    make_entry,
    collect_sorted_rows,
    make_user_entry,
)

WIDGETS_TOML = """
[[stream]]
table = "widget"
entity_type = "WIDGET"
filter = "{size:int} > 1 AND {colour} LIKE 'r%'"
keys = [{ name = "code", fields = ["code"], type = "string" }]
values = [{ name = "order", fields = ["size"], type = "int" }]
"""


def test_setup_sync_rebuild_compact_and_sql_end_to_end(spark, tmp_path):
    widgets = [
        make_entry(size, "CREATE", "WIDGET", code=f"w{size}", size=size, colour="red")
        for size in (1, 2)
    ]
    recording = (
        DataFolderBuilder()
        .audit(0)
        .audit(0)
        .cycle((1, 2, 3))
        .changes(1, 4, *widgets, make_user_entry(3, "CREATE", 1, "new"))
    )
    data_dir = recording.write(tmp_path / "data")
    lake = Lake(spark, f"{tmp_path}/lake")
    (tmp_path / "widgets.toml").write_text(WIDGETS_TOML)

    def run_cli(command, *args):
        main([command, "--lake", lake.root, *args], spark)

    for _ in range(2):
        run_cli("setup", "--load", data_dir, "--buckets", "2")
        run_cli("sync", "--data", data_dir, "--interval", "0")
        assert (lake.latest_version(), lake.snapshot().buckets) == (2, 2)

    run_cli("rebuild", "--tables", f"{tmp_path}/widgets.toml", "widget")
    run_cli("compact", "--whole-audit-log")
    assert collect_sorted_rows(lake.read("widget")) == [(1, "w2", 2, False)]
    assert collect_sorted_rows(lake.read("user")) == [(1, 1, "new", False)]
    assert collect_sorted_rows(lake.read("audit"), "change_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]

    run_cli(
        "sql",
        "SELECT count(*) AS n FROM audit",
        "--version",
        "1",
        "--out",
        f"{tmp_path}/counted",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counted")) == [(2,)]


def test_query_prints_report(spark, sample_data, capsys):
    main(["query", "change_pull_plan", "--data", sample_data], spark)
    assert "first_contact" in capsys.readouterr().out


def test_invalid_declaration_fails_before_any_write(tmp_path, capsys):
    (tmp_path / "bad.toml").write_text(WIDGETS_TOML.replace('"int"', '"money"'))
    with pytest.raises(SystemExit):
        main(
            [
                "sync",
                "--lake",
                f"{tmp_path}/lake",
                "--data",
                "nowhere",
                "--tables",
                f"{tmp_path}/bad.toml",
            ]
        )
    assert (
        "table 'widget': column 'order' has unknown type 'money'"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize(
    "mistake", ["{size:int} >", "{size:int} + 1", "{size:int} > weight"]
)
def test_invalid_filter_expression_fails_before_any_write(spark, tmp_path, mistake):
    (tmp_path / "bad.toml").write_text(
        WIDGETS_TOML.replace("{size:int} > 1 AND {colour} LIKE 'r%'", mistake)
    )
    with pytest.raises(DeclarationError, match="table 'widget': bad filter"):
        main(
            ["setup", "--lake", f"{tmp_path}/lake", "--tables", f"{tmp_path}/bad.toml"],
            spark,
        )
    assert not (tmp_path / "lake").exists()
