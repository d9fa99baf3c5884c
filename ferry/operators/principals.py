"""Users, groups, roles and contacts of the record platform, as tables.

The platform answers one user or group at a time; here each question is a join
or an aggregation over the whole tables:

* ``users``: ``user_id``, ``user_name``, ``display_name``, ``last_name``,
  ``account_status`` (1 active), ``last_login`` (null if never);
* ``memberships``: ``user_id``, ``group_id``; ``groups``: ``group_id``, ``name``;
* ``contacts``: ``user_id``, ``position``, ``contact``;
* ``user_roles``: ``user_id``, ``role_id``;
* ``changes``: ``change_id`` (application order), ``user_id``, ``kind``
  (``add_role``, ``add_group``, ``activate``, ``deactivate``), ``target_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = 1
INACTIVE = 2

ADD_ROLE = "add_role"
ADD_GROUP = "add_group"
ACTIVATE = "activate"
DEACTIVATE = "deactivate"


def first_contacts(contacts: DataFrame) -> DataFrame:
    """Each user's first contact (lowest position)."""
    return contacts.groupBy("user_id").agg(F.min_by("contact", F.struct("position", "contact")).alias("first_contact"))


def principal_links(users: DataFrame, memberships: DataFrame, groups: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per membership (users of each group and groups of each user), plus
    one row with null group for a user in no group; each with the user's first
    contact. Memberships naming unknown users or groups are dropped."""
    member = memberships.select("user_id", "group_id").distinct().join(groups.select("group_id", F.col("name").alias("group_name")), "group_id")
    joined = users.select("user_id", "user_name", "display_name").join(member, "user_id", "left").join(first_contacts(contacts), "user_id", "left")
    return joined.select("user_id", "user_name", "display_name", "group_id", "group_name", F.coalesce("first_contact", F.lit("")).alias("first_contact"))


def never_logged_in(users: DataFrame) -> DataFrame:
    """Active users who never logged in, sorted by last name (then id)."""
    idle = users.filter((F.col("account_status") == ACTIVE) & F.col("last_login").isNull())
    return idle.orderBy(F.col("last_name").asc_nulls_last(), "user_id").select("user_id", "user_name", "display_name")


def apply_changes(users: DataFrame, memberships: DataFrame, user_roles: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The users, memberships and user roles after ``changes``.

    Additions are unions followed by a distinct, so applying a change twice adds
    nothing. A user's status is set by its last activation or deactivation (by
    ``change_id``); changes naming unknown users are ignored.
    """
    known = users.select("user_id")
    changes = changes.join(known, "user_id", "left_semi")
    status = (
        changes.filter(F.col("kind").isin(ACTIVATE, DEACTIVATE))
        .groupBy("user_id")
        .agg(F.max_by("kind", "change_id").alias("_last"))
        .select("user_id", F.when(F.col("_last") == ACTIVATE, F.lit(ACTIVE)).otherwise(F.lit(INACTIVE)).alias("_status"))
    )
    new_users = users.join(status, "user_id", "left").select(
        *[F.coalesce(F.col("_status"), F.col(c)).cast(users.schema[c].dataType).alias(c) if c == "account_status" else F.col(c) for c in users.columns]
    )
    added_groups = changes.filter(F.col("kind") == ADD_GROUP).select("user_id", F.col("target_id").alias("group_id"))
    new_memberships = memberships.select("user_id", "group_id").unionByName(added_groups).distinct()
    added_roles = changes.filter(F.col("kind") == ADD_ROLE).select("user_id", F.col("target_id").alias("role_id"))
    new_roles = user_roles.select("user_id", "role_id").unionByName(added_roles).distinct()
    return new_users, new_memberships, new_roles


def principal_summary(users: DataFrame, memberships: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Per user: status and sorted group and role ids."""
    groups = memberships.groupBy("user_id").agg(F.array_sort(F.collect_set("group_id")).alias("group_ids"))
    roles = user_roles.groupBy("user_id").agg(F.array_sort(F.collect_set("role_id")).alias("role_ids"))
    joined = users.select("user_id", "user_name", "account_status").join(groups, "user_id", "left").join(roles, "user_id", "left")
    empty = F.array().cast("array<bigint>")
    return joined.select("user_id", "user_name", "account_status", F.coalesce("group_ids", empty).alias("group_ids"), F.coalesce("role_ids", empty).alias("role_ids"))
