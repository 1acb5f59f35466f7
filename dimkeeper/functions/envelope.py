"""The envelope of a change entry: the fields that it has besides its payloads."""

from __future__ import annotations

from dimkeeper.functions.documents import restore_number_literals
from dimkeeper.functions.values import as_type

# Each field's column name, with its name in the API's JSON and its type.
ENVELOPE = {
    "change_id": ("id", "bigint"),
    "entity_type": ("entityType", "string"),
    "entity_id": ("entityId", "bigint"),
    "action": ("action", "string"),
    "activation_id": ("activationId", "bigint"),
    "txn_id": ("txnId", "bigint"),
    "changed_at": ("changedAt", "timestamp"),
    "changed_by": ("changedBy", "bigint"),
}


def envelope_value(entry: str, column: str) -> str:
    """SQL for a column's value in ``entry``, a struct of the JSON fields as text."""
    field, type_name = ENVELOPE[column]
    return (
        restore_number_literals(f"{entry}.{field}")
        if type_name == "string"
        else as_type(f"{entry}.{field}", type_name)
    )
