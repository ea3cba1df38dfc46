"""Credential checks, masking and the registry upsert on made-up records."""

from __future__ import annotations

import datetime as dt
import json
from tallyframe.operators import registry as R
from tallyframe.schemas import CONNECTIONS, CONNECTION_UPDATES

T1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def test_missing_fields_in_order(spark):
    # Made-up credential records.
    rows = [("c1", None, None, "", None, None, None, None, T1), ("c2", "acct", "u", "p", None, None, None, None, T1)]
    out = {r.conn_id: (r.missing, r.valid) for r in R.checked_updates(spark.createDataFrame(rows, CONNECTION_UPDATES)).collect()}
    assert out == {"c1": (["user", "account"], False), "c2": ([], True)}


def test_upsert_latest_valid_and_idempotent(spark):
    # Made-up registry and credential updates.
    target = spark.createDataFrame(
        [("a", "snowflake", "h1", "l1", "p1", "s1", "{}", T1), ("b", "snowflake", "h2", "l2", "p2", "s2", "{}", T1)], CONNECTIONS
    )
    updates = spark.createDataFrame([
        ("b", "acct", "user", "pw", "wh", "db", "", None, T1),
        ("b", "acct2", "user2", "pw2", None, "db2", "sc", "role", T2),
        ("c", "acct3", "u3", "p3", None, None, None, None, T1),
        ("d", None, "u4", "p4", None, None, None, None, T2),
    ], CONNECTION_UPDATES)
    state, rejected = R.refresh(target, updates)
    rows = {r.conn_id: r for r in state.collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"].host == "h1"
    assert (rows["b"].host, rows["b"].login, rows["b"].schema_name) == ("acct2", "user2", "db2")
    assert json.loads(rows["b"].extra) == {"account": "acct2", "user": "user2", "password": "pw2", "database": "db2", "schema": "sc", "role": "role"}
    assert [r.conn_id for r in rejected.collect()] == ["d"]
    again, _ = R.refresh(state, updates)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr)
