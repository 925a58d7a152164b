"""Account profiles from silver users.

Silver users has one row per author per response page, so an account appears
many times a day, and names or usernames can change during the month. A day's
profile is the most frequent (name, username) of that day (ties: smallest
username, then name, nulls first); created_at likewise. Both steps are
aggregations that combine map-side, so a very active account does not land
whole in one task; the per-account history window then sees one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_names(accounts: DataFrame) -> DataFrame:
    """One row per (id, process_date) with that day's name and username."""
    return (
        accounts.groupBy("id", "process_date", "name", "username")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id", "process_date")
        .agg(F.min(F.struct((F.lit(0) - F.col("n")).alias("neg"), "username", "name")).alias("p"))
        .select("id", "process_date", F.col("p.name").alias("name"), F.col("p.username").alias("username"))
    )


def daily_profiles(accounts: DataFrame) -> DataFrame:
    """One row per (id, process_date) with that day's profile."""
    created = (
        accounts.groupBy("id", "process_date", "created_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id", "process_date")
        .agg(F.min(F.struct((F.lit(0) - F.col("n")).alias("neg"), "created_at")).alias("c"))
        .select("id", "process_date", F.col("c.created_at").alias("created_at"))
    )
    return daily_names(accounts).join(created, ["id", "process_date"])


def account_profiles_current(accounts: DataFrame) -> DataFrame:
    daily = daily_profiles(accounts)
    per_id = daily.groupBy("id").agg(
        F.max(F.struct("process_date", "created_at", "name", "username")).alias("last"),
        F.min("process_date").alias("first_seen"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return per_id.select(
        "id",
        F.col("last.created_at").alias("created_at"),
        F.col("last.name").alias("name"),
        F.col("last.username").alias("username"),
        "first_seen",
        F.col("last.process_date").alias("last_seen"),
        F.col("n_days").cast("bigint"),
    )


def account_profile_history(accounts: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of days with the same profile."""
    daily = daily_profiles(accounts)
    by_day = Window.partitionBy("id").orderBy("process_date")
    changed = ~(
        F.lag("name").over(by_day).eqNullSafe(F.col("name"))
        & F.lag("username").over(by_day).eqNullSafe(F.col("username"))
    ) | F.lag("process_date").over(by_day).isNull()
    starts = daily.withColumn("_new", changed).where("_new")
    by_version = Window.partitionBy("id").orderBy("process_date")
    return starts.select(
        "id", "name", "username",
        F.col("process_date").alias("valid_from"),
        F.lead("process_date").over(by_version).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def posts_with_profiles(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every post row with the profile its author had when the row was loaded.

    That is the author's newest profile up to the row's process_date. It is
    looked up once per (author, process_date), over one row a day and account,
    and then joined to the posts.
    """
    asked = posts.where(F.col("author_id").isNotNull()).select("author_id", "process_date").distinct()
    profiles = daily_names(accounts).select(
        F.col("id").alias("author_id"), "process_date",
        F.struct(F.col("process_date").alias("profile_date"), "name", "username").alias("profile"),
    )
    so_far = Window.partitionBy("author_id").orderBy("process_date")
    known = asked.join(profiles, ["author_id", "process_date"], "full_outer").withColumn(
        "profile", F.last("profile", ignorenulls=True).over(so_far)
    )
    return posts.join(known, ["author_id", "process_date"], "left").select(
        "id", "query", "process_date", "created_at", "author_id", "profile.profile_date", "profile.name", "profile.username"
    )
