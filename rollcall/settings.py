"""Deployment settings: the member group and the name of the removal activity type.

They are read from the Spark session configuration, so a deployment sets them
once (``spark.conf.set("rollcall.member_group_id", "7")`` or
``--conf rollcall.member_group_id=7``) and every job that is not given an
explicit value uses them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollcall.model import LEAVE_TYPE_NAME, MEMBER_GROUP_ID

MEMBER_GROUP_KEY = "rollcall.member_group_id"
ACTIVITY_TYPE_NAME_KEY = "rollcall.activity_type_name"


def member_group(spark: SparkSession, group_id: int | None = None) -> int:
    """``group_id`` if given, else the configured member group (default 42)."""
    if group_id is not None:
        return int(group_id)
    return int(spark.conf.get(MEMBER_GROUP_KEY, str(MEMBER_GROUP_ID)))


def leave_type_name(spark: SparkSession, name: str | None = None) -> str:
    """``name`` if given, else the configured removal activity type (default ``Leave``)."""
    if name is not None:
        return name
    return spark.conf.get(ACTIVITY_TYPE_NAME_KEY, LEAVE_TYPE_NAME)
