"""Generate a random recording with frequent id collisions and occasional malformed values in every field.

All data, including the corrupted JSON, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random
from typing import Any

from tests.builders import NOON, DataFolderBuilder

_LARGE_ID = 2**60
_CUSTOMER_TENANT_PAIRS = [
    (1, 1),
    (1, 1),
    (1, 1),
    (1, 2),
    (2, 1),
    (_LARGE_ID, _LARGE_ID + 1),
    (0, 0),
]
_NAMES = [
    "ann",
    "ann",
    "Ann ",
    "bob",
    "cy",
    "",
    "null",
    'é\n"😀',
    '{"a":1}',
    7,
    True,
    ["x"],
]
_TYPES = (
    ["USER"] * 5
    + ["RULE"] * 3
    + ["WORKSPACE", "USERGROUP", "MEMBERSHIP", "BUDGET", "ACTIVATION"] * 2
    + ["user"]
)
_ACTIONS = ["CREATE", "CREATE", "UPDATE", "UPDATE", "DELETE", "delete"]
_STREAM_TABLES = [
    "user",
    "workspace",
    "group",
    "llm_access_rule",
    "mcp_access_rule",
    "widget",
]
_LIST_TYPES = [
    "providercatalogue",
    "modelcatalogue",
    "mcpservercatalogue",
    "mcptoolcatalogue",
    "tenant",
    "other",
]
_ID_FIELDS = [
    "userId",
    "workspaceId",
    "userGroupId",
    "groupId",
    "ruleId",
    "budgetId",
    "id",
]
_NAME_FIELDS = ["userName", "email", "workspaceName", "groupName", "budgetName", "name"]
_LIST_ID_FIELDS = [
    "providerCatalogueId",
    "modelCatalogueId",
    "mcpServerCatalogueId",
    "mcpToolCatalogueId",
    "tenantId",
]
_INVALID_VALUES = [
    None,
    None,
    "",
    "x",
    " 1",
    "1\n",
    1.5,
    "1e1",
    2**63,
    [1],
    {"a": 1},
    "[1]",
]
_MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "7",
    '"text"',
    '[{"entries":[{}]}]',
    '{"entries":{"a":1}}',
    '{"entries":"[1]"}',
]


def generate_messy_recording(seed: int) -> DataFolderBuilder:
    return _RecordingGenerator(seed).recording()


class _RecordingGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.made = DataFolderBuilder()

    def recording(self) -> DataFolderBuilder:
        self._stored_state()
        for pair in set(_CUSTOMER_TENANT_PAIRS):
            self._audit_rows(pair, 60 * _CUSTOMER_TENANT_PAIRS.count(pair))
        self._calls()
        offsets = dict.fromkeys(_CUSTOMER_TENANT_PAIRS, 1)
        for _ in range(70):
            self._cycle(offsets)
        for rows in self.made.tables.values():
            self.random.shuffle(rows)
            # Page ids keep their order within a cycle, but not between cycles.
            for row in rows:
                if "page_id" in row:
                    row["page_id"] += row["cycle_id"] * 7 % 11 * 10_000
        return self.made

    def _one_in(self, n: int) -> bool:
        return self.random.randrange(n) == 0

    def _spoiled(self, value: Any, one_in: int = 12) -> Any:
        return self.random.choice(_INVALID_VALUES) if self._one_in(one_in) else value

    def _nullable(self, value: Any) -> Any:
        return None if self._one_in(8) else value

    def _id(self) -> int:
        return self.random.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, _LARGE_ID + 1])

    def _number(self, value: int) -> Any:
        return self._spoiled(
            self.random.choice([value, str(value), str(value), f"+0{value}"])
        )

    def _flag(self) -> Any:
        return self._spoiled(self.random.choice([False] * 12 + [True, "YES", 1, "f"]))

    def _time(self) -> Any:
        suffix = self.random.choice(["Z", "Z", ".123456Z", "+05:30", "-0200", ""])
        return self._spoiled(
            f"2026-0{self.random.randint(2, 3)}-{self.random.choice([10, 11, 30])}T11:00:00{suffix}"
        )

    def _object(self, fields: dict[str, Any]) -> Any:
        """Return ``fields``, or occasionally a non-object value such as its JSON-encoded string."""
        return (
            self.random.choice([None, 5, [fields], json.dumps(fields)])
            if self._one_in(25)
            else fields
        )

    def _payload(self) -> Any:
        fields = {name: self._number(self._id()) for name in _ID_FIELDS}
        fields |= {
            name: self._nullable(self.random.choice(_NAMES)) for name in _NAME_FIELDS
        }
        fields |= {
            name: self._number(self.random.randrange(5))
            for name in ("ruleType", "priority", "action")
        }
        fields |= {
            "isDeleted": self._flag(),
            "isForced": self._flag(),
            "op": self.random.choice(["upsert"] * 12 + ["delete", "DELETE"]),
            "limitAmount": self._spoiled(
                self.random.choice(["1.005", 1.01, "-2.675", 10**10, "9999999999.99"])
            ),
            "modelIds": self._spoiled(
                [self._number(1) for _ in range(self.random.randrange(3))]
            ),
            "modifiedTypes": self._spoiled(self.random.sample([*_TYPES, None], 4)),
            "expiresAt": self._time(),
        }
        return self._object(
            {name: value for name, value in fields.items() if not self._one_in(8)}
        )

    def _entry(self, change_id: int) -> Any:
        return self._object(
            {
                "id": self._number(change_id),
                "entityType": self._spoiled(self.random.choice(_TYPES), 25),
                "action": None if self._one_in(15) else self.random.choice(_ACTIONS),
                **{
                    name: self._number(self._id())
                    for name in ("entityId", "activationId", "txnId", "changedBy")
                },
                "changedAt": self._time(),
                "machine": self._payload(),
                "human": self._spoiled({"z": 1, "name": self.random.choice(_NAMES)}),
            }
        )

    def _answer(self, table: str, content: Any, **request: Any) -> None:
        body = json.dumps(
            content, ensure_ascii=self._one_in(2), indent=self.random.choice([None, 1])
        )
        status = 200
        if self._one_in(15):
            body = self.random.choice(_MALFORMED_BODIES)
        elif self._one_in(60):
            body = self.random.choice(
                [
                    body[:-1],
                    body + "}",
                    body + " x",
                    f"{body},{body}",
                    "<html>",
                    "{'a':1}",
                ]
            )
        elif self._one_in(80):
            status = self.random.choice([None, 410, 503])
        elif table == "change_pages" and self._one_in(12):
            status = 410
        self.made.page(table, body, status, **request)

    def _header(self, next_offset: int) -> dict[str, Any]:
        return {
            "nextOffset": self._spoiled(next_offset, 70),
            "hasMore": self._spoiled(self._one_in(3), 70),
        }

    def _cycle(self, offsets: dict[tuple[int, int], int]) -> None:
        self.made.cycle_id += self.random.randint(1, 3)
        self.made.clock += timedelta(
            hours=self.random.randint(-12, 20), microseconds=self.random.randrange(999)
        )
        pairs = self.random.choices(_CUSTOMER_TENANT_PAIRS, k=self.random.randrange(5))
        for _ in range(self.random.choice([0, 1, 1, 1, 1, 2])):
            self._registry_page(pairs, offsets)
        for pair in pairs:
            start = offsets[pair] + self.random.choice([0] * 40 + [-2] * 10 + [1])
            offsets[pair] = end = start + self.random.randrange(9)
            entries = [
                self._entry(abs(self.random.randint(start - 1, end)))
                for _ in range(self.random.randrange(16))
            ]
            request = {
                "customer_id": pair[0],
                "tenant_id": pair[1],
                "request_offset": start,
            }
            self._answer(
                "change_pages", {"entries": entries, **self._header(end)}, **request
            )
        for object_type in self.random.choices(_LIST_TYPES, k=3):
            member_keys = self.random.sample(
                ["9", "10", "a", "é", ""], self.random.randrange(5)
            )
            members = {key: self._member() for key in member_keys}
            customer_id, tenant_id = self.random.choice(_CUSTOMER_TENANT_PAIRS)
            self._answer(
                "list_pages",
                members,
                object_type=object_type,
                customer_id=customer_id,
                tenant_id=tenant_id,
            )

    def _registry_page(
        self, pairs: list[tuple[int, int]], offsets: dict[tuple[int, int], int]
    ) -> None:
        entries = [
            self._object(
                {
                    "seq": self._number(self.random.randrange(4)),
                    "customerId": self._number(pair[0]),
                    "tenantId": self._number(pair[1]),
                    "lastChangeId": self._number(offsets[pair] + 8),
                }
            )
            for pair in pairs
        ]
        if not pairs and self._one_in(4):
            entries = [
                {"customerId": 1, "tenantId": 1, "lastChangeId": 0}
            ] * self.random.choice([999, 1000])
        global_catalogue = self._object(
            {"schemaRevision": self._number(self.random.randrange(3))}
        )
        content = {
            "entries": entries,
            **self._header(self.random.randrange(99)),
            "globalCatalog": global_catalogue,
        }
        self._answer("registry_pages", content, request_offset=20)

    def _member(self) -> Any:
        fields = {name: self._number(self._id()) for name in _LIST_ID_FIELDS}
        for name in ("name", "serverUrl", "category", "risk", "defaultAccessMode"):
            fields[name] = self._nullable(self.random.choice(_NAMES))
        return self._object({**fields, "isDeleted": self._flag()})

    def _stored_row(self) -> dict[str, Any]:
        return {"name": self.random.choice(_NAMES[:5]), "is_deleted": self._one_in(3)}

    def _stored_state(self) -> None:
        for customer_id in (1, 2, 3):
            for dimension in _STREAM_TABLES:
                for entity_id in self.random.sample(range(10), 4):
                    row = {
                        "dimension": dimension,
                        "customer_id": customer_id,
                        "entity_id": entity_id,
                    }
                    self.made.add("stored_entities", **row, **self._stored_row())
        for _ in range(60):
            dimension = self.random.choice(
                ["provider", "model", "mcp_server", "mcp_tool", "tenant"]
            )
            row = {"dimension": dimension, "entity_id": self.random.randrange(12)}
            row["parent_id"] = self._nullable(self._id())
            self.made.add("stored_catalogue", **row, **self._stored_row())
        for (customer_id, tenant_id), offset in {
            (1, 1): 3,
            (2, 1): 0,
            (3, 3): 50,
        }.items():
            self.made.add(
                "stored_tenants",
                customer_id=customer_id,
                tenant_id=tenant_id,
                **self._stored_row(),
            )
            self.made.add(
                "change_cursors",
                customer_id=customer_id,
                tenant_id=tenant_id,
                next_change_offset=offset,
            )
        for object_type, since in zip(
            _LIST_TYPES, ["2026-03-14T00:00:00.5+01:00", "2026-03-01", None]
        ):
            self.made.add(
                "catalogue_cursors", object_type=object_type, next_updated_since=since
            )
        self.made.add("sync_marks", next_seq_offset=-4).add(
            "sync_marks", schema_revision=1
        )

    def _audit_rows(self, pair: tuple[int, int], num_changes: int) -> None:
        for change_id in self.random.sample(range(2 * num_changes), num_changes):
            machine_json = json.dumps(self._payload())
            human_json = json.dumps(
                {
                    name: self._nullable(self.random.choice(_NAMES))
                    for name in "abc"
                    if self._one_in(2)
                }
            )
            id_columns = ("entity_id", "activation_id", "txn_id", "changed_by")
            columns = {name: self._nullable(self._id()) for name in id_columns}
            columns |= {
                "entity_type": self.random.choice(_TYPES),
                "action": self.random.choice(_ACTIONS),
                "machine_payload": self.random.choice(
                    [machine_json] * 15 + [None, machine_json[:-1], machine_json + "]"]
                ),
                "human_payload": self.random.choice(
                    [human_json] * 15 + [None, human_json + " x", f"[{human_json}]"]
                ),
            }
            minute = self._nullable(
                change_id // 12 * 30
                + self.random.choice([0] * 20 + [-1440, 1440, 0.00001])
            )
            for _ in range(self.random.choice([1, 1, 1, 2])):
                self.made.audit(change_id, minute, pair, **columns)

    def _calls(self) -> None:
        for call_id in range(400):
            customer_id, tenant_id = self.random.choice(_CUSTOMER_TENANT_PAIRS)
            column_names = (
                "user_id",
                "workspace_id",
                "model_id",
                "mcp_tool_id",
                "access_rule_id",
                "tokens",
            )
            row = {name: self._nullable(self._id()) for name in column_names}
            row["called_at"] = NOON + timedelta(
                minutes=30 * self.random.randint(-2, 90)
            )
            for _ in range(self.random.choice([1, 1, 1, 2])):
                self.made.add(
                    "gateway_calls",
                    call_id=call_id,
                    customer_id=customer_id,
                    tenant_id=tenant_id,
                    **row,
                )
