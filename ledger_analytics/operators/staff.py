"""Staff account changes: create, patch and soft-delete in seq order.

Whether a change is accepted can depend on earlier ones: a username may be taken
only if no other account holds it at that point, which earlier creates and renames
decide, and a change may name an account that an earlier change creates.  Changes
that neither claim a username nor name a new account depend on nothing but the
stored accounts, so joins settle them all at once.  The others are dealt into
blocks by seq.  Each block is judged once, in order, against the accounts that it
concerns as the blocks before it left them.  So a long chain of dependent changes
costs one pass, settled changes are never judged again, and no task holds more than
``BLOCK`` changes with their accounts.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.operators.sequence import max_id
from ledger_analytics.session import stored

ROLES = ("admin", "staff")
USER_COLUMNS = ["id", "username", "full_name", "role", "address", "phone", "is_active",
                "created_at", "updated_at"]

# So many changes at most are judged in order by one task.
BLOCK = 50_000

# Sorts before every change: the usernames held when the batch starts.
BEFORE_ALL = -(2 ** 63)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _static(changes: DataFrame) -> DataFrame:
    """Per-change facts that do not depend on other changes."""
    admin = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    op = F.col("op")
    sets_username = _present(F.col("username"))
    sets_role = (op == "create") | (_present(F.col("role")) & admin)
    patch = (sets_username | _present(F.col("full_name")) | sets_role
             | F.coalesce(F.col("has_address"), F.lit(False))
             | F.coalesce(F.col("has_phone"), F.lit(False)))
    bad_role = sets_role & ~F.coalesce(F.col("role").isin(*ROLES), F.lit(False))
    static_reason = (
        F.when(op == "create",
               F.when(~admin, "not_admin")
               .when(~sets_username | ~_present(F.col("full_name")), "missing_field")
               .when(bad_role, "bad_role"))
        .when(op == "update",
              F.when(F.col("id").isNull(), "unknown_id")
              .when(~admin & ~F.coalesce(F.col("actor_id") == F.col("id"), F.lit(False)),
                    "not_authorized")
              .when(~patch, "empty_update")
              .when(bad_role, "bad_role"))
        .when(op == "delete",
              F.when(~admin, "not_admin").when(F.col("id").isNull(), "unknown_id"))
        .otherwise("unknown_op"))
    return changes.select(
        "*", admin.alias("_admin"), sets_username.alias("_sets_username"),
        sets_role.alias("_sets_role"), static_reason.alias("_static_reason"))


def _settled_alone(static: DataFrame, users: DataFrame) -> DataFrame:
    """(seq, reason) of changes that name no new account and claim no username."""
    known = users.select("id", F.lit(True).alias("_known")).distinct()
    reason = F.col("_static_reason")
    missing = F.when(F.col("_known").isNull(), "unknown_id")
    return static.join(known, "id", "left").select("seq", F.when(
        F.col("op") == "update", F.coalesce(missing, reason)).when(
        F.col("op") == "delete", F.coalesce(reason, missing)).otherwise(reason).alias("reason"))


def _judge_block(block: DataFrame, accounts: DataFrame, largest_id: int) -> DataFrame:
    """(seq, reason, new_id) of the changes in ``block``, judged in seq order.

    ``accounts`` has the id and the username, as the block finds them, of every
    stored or new account that the block names or that holds a username it wants.
    """
    def judge(accounts: pa.Table, changes: pa.Table) -> pa.Table:
        username_of = {row["id"]: row["username"] for row in accounts.to_pylist()}
        holders, last_id, verdicts = Counter(username_of.values()), largest_id, []
        for c in sorted(changes.to_pylist(), key=lambda row: row["seq"]):
            creates, account = c["op"] == "create", c["id"]
            missing = "unknown_id" if not creates and account not in username_of else None
            reasons = [missing, c["_static_reason"]] if c["op"] == "update" else [c["_static_reason"], missing]
            reason = next(filter(None, reasons), None)
            claimed = c["username"] if c["_sets_username"] and c["op"] != "delete" else None
            own = None if creates else username_of.get(account)
            if reason is None and claimed and holders[claimed] > (own == claimed):
                reason = "username_taken"
            if reason is None and creates:
                account = last_id = last_id + 1
            if reason is None and claimed:
                holders[own] -= 1
                holders[claimed] += 1
                username_of[account] = claimed
            verdicts.append((c["seq"], reason, account if creates and reason is None else None))
        seqs, reasons, new_ids = zip(*verdicts) if verdicts else ((), (), ())
        return pa.table({"seq": pa.array(seqs, pa.int64()), "reason": pa.array(reasons, pa.string()),
                         "new_id": pa.array(new_ids, pa.int64())})

    one = F.lit(0).alias("_one")
    return (accounts.select("id", "username", one).groupBy("_one")
            .cogroup(block.select("seq", "op", "id", "username", "_sets_username", "_static_reason", one).groupBy("_one"))
            .applyInArrow(judge, "seq long, reason string, new_id long"))


def _accounts_of(block: DataFrame, held: DataFrame) -> DataFrame:
    """Latest username of each account that ``block`` names or whose username it wants.

    ``held`` lists every username an account has had, with the seq of its claim.
    """
    wanted = held.join(block.select("username"), "username", "left_semi").select("id")
    concerned = stored(wanted.unionByName(block.select("id")).distinct(), "staff-accounts")
    return held.join(concerned, "id", "left_semi").groupBy("id").agg(
        F.max_by("username", "seq").alias("username"))


def resolve(users: DataFrame, changes: DataFrame) -> DataFrame:
    """(seq, reason, new_id) of every change: reason is null when accepted, new_id
    the account that an accepted create adds."""
    last_id = max_id(users)
    static = _static(changes)
    linked = F.coalesce(F.col("id") > last_id, F.lit(False)) | (
        F.col("_static_reason").isNull() & ((F.col("op") == "create") | F.col("_sets_username")))
    verdicts = [_settled_alone(static.filter(~linked), users).withColumn("new_id", F.lit(None).cast("bigint"))]
    open_changes = static.filter(linked)
    blocks = max(1, math.ceil(open_changes.count() / BLOCK))
    open_changes = stored(open_changes.repartitionByRange(blocks, "seq").withColumn(
        "_block", F.spark_partition_id()), "staff-changes")
    held = users.select("id", "username", F.lit(BEFORE_ALL).cast("bigint").alias("seq"))
    for number in range(blocks):
        block = open_changes.filter(F.col("_block") == number)
        judged = stored(_judge_block(block, _accounts_of(block, held), last_id), "staff-verdicts")
        verdicts.append(judged)
        last_id = max(last_id, max_id(judged, "new_id"))
        claims = block.join(judged.filter("reason is null"), "seq").filter(
            F.col("_sets_username") & (F.col("op") != "delete"))
        held = held.unionByName(claims.select(F.coalesce("new_id", "id").alias("id"), "username", "seq"))
    return reduce(DataFrame.unionByName, verdicts)


def _last(sets: Column, value: Column) -> Column:
    """The value of the latest accepted change (by seq) that sets it."""
    return F.max(F.when(sets, F.struct(F.col("seq"), value.alias("v"))))


def apply_staff_changes(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users after the changes, and the refused changes with a reason."""
    verdict = stored(resolve(users, changes), "staff-verdicts")
    accepted = verdict.filter(F.col("reason").isNull())
    acts = _static(changes).join(accepted.select("seq", "new_id"), "seq").withColumn(
        "_user", F.coalesce("new_id", "id"))
    op = F.col("op")
    has_address = F.coalesce(F.col("has_address"), F.lit(False))
    has_phone = F.coalesce(F.col("has_phone"), F.lit(False))
    per_user = acts.groupBy(F.col("_user").alias("id")).agg(
        _last(F.col("_sets_username"), F.col("username")).alias("n_username"),
        _last(_present(F.col("full_name")), F.col("full_name")).alias("n_full_name"),
        _last(F.col("_sets_role"), F.col("role")).alias("n_role"),
        _last(has_address, F.col("address")).alias("n_address"),
        _last(has_phone, F.col("phone")).alias("n_phone"),
        F.max(F.when(op == "delete", F.lit(True))).alias("n_deleted"),
        F.min(F.when(op == "create", F.col("event_ts"))).alias("n_created"),
        _last(F.lit(True), F.col("event_ts")).alias("n_touched"))
    blanks = [F.lit(None).cast(users.schema[c].dataType).alias(c)
              for c in USER_COLUMNS if c != "id"]
    base = users.select(*USER_COLUMNS).unionByName(
        accepted.filter("new_id is not null").select(F.col("new_id").alias("id"), *blanks))

    def latest(name: str) -> Column:
        change = F.col(f"n_{name}")
        return F.when(change.isNotNull(), change["v"]).otherwise(F.col(name)).alias(name)

    merged = base.join(per_user, "id", "left").select(
        "id", latest("username"), latest("full_name"), latest("role"), latest("address"),
        latest("phone"),
        F.when(F.col("n_deleted"), F.lit(False))
        .when(F.col("n_created").isNotNull(), F.lit(True)).otherwise(F.col("is_active"))
        .alias("is_active"),
        F.coalesce(F.col("n_created"), F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("n_touched.v"), F.col("updated_at")).alias("updated_at"))
    rejects = changes.join(verdict.filter(F.col("reason").isNotNull()).select("seq", "reason"), "seq")
    return merged, rejects
