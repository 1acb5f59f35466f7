from __future__ import annotations

import pytest

from dimkeeper.plans.maintenance import IntegrityError, check_same_entries
from dimkeeper.sources.data_folder import DataFolder
from tests.builders import DataFolderBuilder


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("change_id != 2"),
        lambda df: df.union(df.where("change_id = 2")),
        lambda df: df.replace("UPDATE", "DELETE"),
        lambda df: df.selectExpr(
            "* EXCEPT (entity_id, txn_id)", "txn_id AS entity_id", "entity_id AS txn_id"
        ),
    ],
    ids=["missing", "repeated", "altered", "shifted"],
)
def test_detects_corrupted_audit_log_copy(spark, tmp_path, damage):
    audit_df = DataFolder(
        spark, DataFolderBuilder().audit(1).audit(1).audit(2, txn_id=5).write(tmp_path)
    ).read("audit_log")
    with pytest.raises(IntegrityError):
        check_same_entries(audit_df, damage(audit_df.distinct()))
