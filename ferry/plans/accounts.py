"""Users and groups of the platform: who belongs where, who never logged in, and the tables
after requested changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import principals
from ferry.session import new_run_folder
from ferry.sinks.tables import write_table
from ferry.sources.tables import Tables

#: Reasons why a requested change of an account is not applied.
UNKNOWN_USER, UNKNOWN_GROUP, UNKNOWN_ACTION = "UNKNOWN_USER", "UNKNOWN_GROUP", "UNKNOWN_ACTION"


def users_of(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("kind") == "user").select(
        F.col("account_id").alias("user_id"), F.col("name").alias("user_name"), "display_name", "last_name", F.col("status").alias("account_status"), F.col("last_login_at").alias("last_login")
    )


def groups_of(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("kind") == "group").select(F.col("account_id").alias("group_id"), "name")


def _listed(accounts: DataFrame, column: str, name: str) -> DataFrame:
    return accounts.filter(F.col("kind") == "user").select(F.col("account_id").alias("user_id"), F.posexplode(column).alias("position", name))


def judged_changes(changes: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Requested account changes with the role or group that they are about, and ``reject``.

    A group is named; of groups with the same name the one with the lowest id is meant.
    """
    ids = groups.groupBy(F.col("name").alias("group_name")).agg(F.min("group_id").alias("_group_id"))
    rows = changes.filter(F.col("application_id").isNull()).join(ids, "group_name", "left")
    rows = rows.join(users.select("user_id", F.lit(True).alias("_known")), "user_id", "left")
    target = F.when(F.col("action") == principals.ADD_GROUP, F.col("_group_id")).when(F.col("action") == principals.ADD_ROLE, F.col("role_id"))
    actions = (principals.ADD_GROUP, principals.ADD_ROLE, principals.ACTIVATE, principals.DEACTIVATE)
    reject = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_USER))
        .when(~F.coalesce(F.col("action").isin(*actions), F.lit(False)), F.lit(UNKNOWN_ACTION))
        .when((F.col("action") == principals.ADD_GROUP) & target.isNull(), F.lit(UNKNOWN_GROUP))
    )
    return rows.select("change_id", "user_id", F.col("action").alias("kind"), target.cast("bigint").alias("target_id"), reject.alias("reject"))


# Jobs ------------------------------------------------------------------------------


def join_principals(spark: SparkSession, root: str) -> DataFrame:
    """Every user with each of their groups and their first contact."""
    accounts = Tables(spark, root).accounts
    memberships, contacts = _listed(accounts, "group_ids", "group_id"), _listed(accounts, "emails", "contact")
    return principals.principal_links(users_of(accounts), memberships, groups_of(accounts), contacts)


def users_never_logged_in(spark: SparkSession, root: str) -> DataFrame:
    """Active users without any login, by last name."""
    return principals.never_logged_in(users_of(Tables(spark, root).accounts))


def apply_principal_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status, groups and roles of every user after the requested changes.

    Changes that name unknown users, groups or actions are listed under ``out/rejected_changes``.
    """
    t, out = Tables(spark, root), out or new_run_folder(spark, "apply_principal_changes")
    users, groups = users_of(t.accounts), groups_of(t.accounts)
    changes = write_table(judged_changes(t.platform_changes, users, groups), f"{out}/changes")
    write_table(changes.filter(F.col("reject").isNotNull()), f"{out}/rejected_changes")
    memberships, roles = _listed(t.accounts, "group_ids", "group_id"), _listed(t.accounts, "role_ids", "role_id")
    after = principals.apply_changes(users, memberships, roles, changes.filter(F.col("reject").isNull()))
    return principals.principal_summary(*after)
