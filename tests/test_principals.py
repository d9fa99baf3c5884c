from datetime import datetime

from ferry.operators import principals, workflow
from ferry.operators.history import distinct_history
from ferry.operators.hierarchy import resolve_paths
from ferry.plans import accounts

USERS = "user_id bigint, user_name string, display_name string, last_name string, account_status int, last_login timestamp"


def made_up_users(spark):
    # made-up accounts for the test
    return spark.createDataFrame(
        [
            (1, "ana", "Ana B", "Braga", 1, None),
            (2, "rui", "Rui A", "Alves", 1, datetime(2024, 3, 1)),
            (3, "eva", "Eva C", "Costa", 2, None),
            (4, "ivo", "Ivo A", "Alves", 1, None),
            (5, "lia", "Lia", None, 1, None),
        ],
        USERS,
    )


def test_never_logged_in_sorted_by_last_name(spark):
    got = [tuple(r) for r in principals.never_logged_in(made_up_users(spark)).collect()]
    assert got == [(4, "ivo", "Ivo A"), (1, "ana", "Ana B"), (5, "lia", "Lia")]


def test_principal_links(spark):
    users = made_up_users(spark)
    groups = spark.createDataFrame([(10, "Admins"), (11, "Legal")], "group_id bigint, name string")
    memberships = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 11), (9, 10), (3, 99)], "user_id bigint, group_id bigint")
    contacts = spark.createDataFrame([(1, 2, "b@x"), (1, 1, "a@x"), (2, 5, "r@x")], "user_id bigint, position int, contact string")
    got = sorted((r.user_id, r.group_name, r.first_contact) for r in principals.principal_links(users, memberships, groups, contacts).collect())
    assert got == [(1, "Admins", "a@x"), (1, "Legal", "a@x"), (2, "Legal", "r@x"), (3, None, ""), (4, None, ""), (5, None, "")]


def test_apply_changes_is_idempotent(spark):
    users = made_up_users(spark)
    memberships = spark.createDataFrame([(1, 10)], "user_id bigint, group_id bigint")
    roles = spark.createDataFrame([(2, 7)], "user_id bigint, role_id bigint")
    changes = spark.createDataFrame(
        [(1, 1, "deactivate", None), (2, 1, "activate", None), (3, 3, "activate", None), (4, 2, "add_group", 10), (5, 2, "add_role", 7), (6, 8, "add_group", 10), (7, 4, "deactivate", None)],
        "change_id bigint, user_id bigint, kind string, target_id bigint",
    )
    u, m, r = principals.apply_changes(users, memberships, roles, changes)
    status = {row.user_id: row.account_status for row in u.collect()}
    assert status == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1}
    assert sorted(tuple(x) for x in m.collect()) == [(1, 10), (2, 10)]
    assert sorted(tuple(x) for x in r.collect()) == [(2, 7)]
    u2, m2, r2 = principals.apply_changes(u, m, r, changes)
    assert m2.count() == m.count() and r2.count() == r.count()


def test_select_transitions(spark):
    actions = spark.createDataFrame(
        [(1, 1, 100, "Analisar", 1), (1, 2, 101, "Enviar ao arquivo", 2), (1, 3, 102, "Enviar ao arquivo", 3), (1, 4, 103, "Encerrar", 4), (2, 1, 200, "Analisar", 1), (3, 1, None, "Enviar ao arquivo", 5)],
        "record_id bigint, position int, node_id bigint, name string, completion_code int",
    )
    got = {r.record_id: (r.node_id, r.completion_code, r.reject) for r in workflow.select_transitions(actions, "Enviar").collect()}
    assert got == {1: (102, 3, None), 2: (None, None, "NO_MATCH"), 3: (None, 5, None)}


def test_distinct_history(spark):
    audits = spark.createDataFrame(
        [(1, 5, "b"), (1, 1, "b"), (1, 2, ""), (1, 3, "a"), (1, 4, None), (1, 6, "0"), (1, 7, "false"), (2, 1, ""), (3, 9, "B "), (3, 8, "b")],
        "record_id bigint, position bigint, original_value string",
    )
    got = {r.record_id: list(r["values"]) for r in distinct_history(audits).collect()}
    assert got == {1: ["b", "a"], 3: ["b", "B "]}


def test_resolve_paths(spark):
    values = spark.createDataFrame(
        [(1, "a", None), (2, "b", 1), (3, "c", 2), (4, " d ", 99), (5, "e", 3), (6, "x", 7), (7, "y", 6)],
        "value_id bigint, name string, parent_id bigint",
    )
    got = {r.value_id: (r.path, r.depth) for r in resolve_paths(values).collect()}
    assert got[3] == ("a:b:c", 3) and got[5] == ("a:b:c:e", 4) and got[4] == (" d ", 1) and got[1] == ("a", 1)
    # 6 and 7 are each other's parents, so neither has a root
    assert got[6] == got[7] == (None, None)


def test_accounts_of_a_table(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/accounts.parquet").collect()
    users, groups = {r.account_id: r for r in rows if r.kind == "user"}, {r.account_id: r.name for r in rows if r.kind == "group"}
    contact = {i: (u.emails or [None])[0] or "" for i, u in users.items()}
    member = {i: set(u.group_ids or []) & set(groups) for i, u in users.items()}
    wanted = {(i, g, groups.get(g), contact[i]) for i in users for g in member[i] or {None}}
    assert {(r.user_id, r.group_id, r.group_name, r.first_contact) for r in accounts.join_principals(spark, sf001).collect()} == wanted
    idle = [r.user_id for r in accounts.users_never_logged_in(spark, sf001).collect()]
    assert sorted(idle) == sorted(i for i, u in users.items() if u.status == 1 and u.last_login_at is None)

    status, roles = {i: u.status for i, u in users.items()}, {i: set(u.role_ids or []) for i, u in users.items()}
    member, rejected = {i: set(u.group_ids or []) for i, u in users.items()}, set()
    for c in sorted((c for c in spark.read.parquet(f"{sf001}/platform_changes.parquet").collect() if c.application_id is None), key=lambda c: c.change_id):
        named = [g for g, name in groups.items() if name == c.group_name]
        if c.user_id not in users or (c.action == "add_group" and not named):
            rejected.add(c.change_id)
        elif c.action == "add_group":
            member[c.user_id].add(min(named))
        elif c.action == "add_role":
            roles[c.user_id].add(c.role_id)
        else:
            status[c.user_id] = 1 if c.action == "activate" else 2
    found = accounts.apply_principal_changes(spark, sf001, out=str(tmp_path)).collect()
    assert {r.user_id: (r.account_status, r.group_ids, r.role_ids) for r in found} == {i: (status[i], sorted(member[i]), sorted(roles[i])) for i in users}
    assert {r.change_id for r in spark.read.parquet(str(tmp_path / "rejected_changes")).collect()} == rejected and rejected
