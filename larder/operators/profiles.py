"""Build user profiles from the log of profile saves and join them to requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.sql import assign, named_columns, nan_to_null, number
from larder.operators.joins import join_lookup
from larder.operators.ordering import add_running_totals

# Defaults for values missing from a profile or request.
DEFAULT_BUDGET = 50.0
DEFAULT_NUTRITION = 70.0
DEFAULT_PREP_TIME = 60
DEFAULT_DAYS = 7

LIMIT_COLUMNS = ("max_budget", "min_nutrition", "max_prep_time")
LIST_COLUMNS = ("dietary_restrictions", "preferred_ingredients", "avoid_ingredients")
PROFILE_COLUMNS = ("user_id", "save_id", *LIMIT_COLUMNS, *LIST_COLUMNS)
SAVE_ORDER = ("saved_at", "save_id")


def fill_defaults(saves: DataFrame) -> DataFrame:
    """Fill missing values with defaults. Each save is a full snapshot, so nothing carries forward."""
    return assign(
        saves,
        max_budget=f"coalesce({nan_to_null('max_budget')}, {number(DEFAULT_BUDGET)})",
        min_nutrition=f"coalesce({nan_to_null('min_nutrition')}, {number(DEFAULT_NUTRITION)})",
        max_prep_time=f"coalesce(max_prep_time, {DEFAULT_PREP_TIME})",
        **{name: f"coalesce({name}, array())" for name in LIST_COLUMNS},
    )


def get_latest_profiles(saves: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each user's latest save with defaults and `extra_aggs`, for batch or streaming input."""
    latest_save = (
        f"max(struct({', '.join([*SAVE_ORDER, *LIMIT_COLUMNS, *LIST_COLUMNS])}))"
    )
    per_user = saves.groupBy("user_id").agg(
        *named_columns(newest=latest_save, **extra_aggs)
    )
    return fill_defaults(per_user.select("user_id", "newest.*", *extra_aggs))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Fill missing `plan_days` with the default and remove duplicate requests."""
    return requests.selectExpr(
        "request_id",
        "user_id",
        "requested_at",
        f"coalesce(plan_days, {DEFAULT_DAYS}) AS plan_days",
    ).distinct()


def join_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join deduplicated requests to user profiles. Profile columns are null if unmatched."""
    return join_lookup(requests, profiles, ["user_id"], "left")


def filter_matched_requests(requests_with_profiles: DataFrame) -> DataFrame:
    """Return the requests that matched a profile."""
    return requests_with_profiles.where("save_id IS NOT NULL")


def filter_unmatched_requests(requests_with_profiles: DataFrame) -> DataFrame:
    """Return the requests that matched no profile, with the reason."""
    return requests_with_profiles.where("save_id IS NULL").selectExpr(
        "request_id",
        "user_id",
        "IF(user_id IS NULL, 'no_user', 'no_profile') AS reason",
    )


def join_profiles_as_of(requests: DataFrame, saves: DataFrame) -> DataFrame:
    """Join deduplicated requests to the user's latest save at or before the request time.

    Saves and requests are unioned into one timeline per user. The running count of saves acts as a
    version number in the join key, which avoids pairing each request with all of the user's saves.
    """
    distinct_saves = (
        fill_defaults(saves).select("user_id", *SAVE_ORDER, *LIMIT_COLUMNS).distinct()
    )
    events = assign(distinct_saves, moment="saved_at", saves="1").unionByName(
        assign(requests.where("user_id IS NOT NULL"), moment="requested_at", saves="0"),
        allowMissingColumns=True,
    )
    # A save's request_id is null and nulls sort first, so it precedes requests with the same timestamp.
    timeline = add_running_totals(
        events, ["user_id"], ["moment", "request_id", "save_id"], ["saves"]
    )
    join_keys = ["user_id", "running_saves"]
    versioned_requests = timeline.where("saves = 0").select(
        *requests.columns, "running_saves"
    )
    profile_versions = timeline.where("saves = 1").select(
        *join_keys, "save_id", *LIMIT_COLUMNS
    )
    return join_lookup(versioned_requests, profile_versions, join_keys).drop(
        "running_saves"
    )
