"""Notification message building and routing to chat rooms."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lawloom.functions.keys import notification_key, deterministic_event_id
from lawloom.functions.nested import to_compact_json, build_struct
from lawloom.functions.text import ascii_upper
from lawloom.operators.envelope import DEFAULT_EVENT_TYPE, POSITION_COLUMNS, encode
from lawloom.schemas import TEXT, record
from lawloom.topics import NOTIFICATION_TOPIC

NOTIFICATION_PAYLOAD = record("title message severity", channels=ArrayType(TEXT))

CHAT_CHANNEL = "slack"


class Route(NamedTuple):
    """Target chat rooms and mentions for one alert level."""

    rooms: Sequence[str] = ()
    mentions: Sequence[str] = ()
    enabled: bool = True


# The default route for each alert level.
ROUTES = {
    "INFO": Route(["general"]),
    "WARNING": Route(["alerts"]),
    "ERROR": Route(["alerts", "critical"]),
    "CRITICAL": Route(["alerts", "critical"], ["@channel"]),
}


def resolve_route(level: Column, routes: Mapping[str, Route]) -> Column:
    """Return a struct with the level's ``enabled`` flag and sorted ``rooms`` and ``mentions``.

    Both arrays are empty for a disabled level. Levels missing from ``routes`` use their default route.
    """
    if unknown := set(routes) - set(ROUTES):
        raise ValueError(
            f"Unknown alert levels {sorted(unknown)}; the levels are {list(ROUTES)}"
        )

    def to_literal(route: Route) -> Column:
        name_lists = (
            sorted(set(names)) if route.enabled else []
            for names in (route.rooms, route.mentions)
        )
        rooms, mentions = (F.lit(names).cast(ArrayType(TEXT)) for names in name_lists)
        return build_struct(
            enabled=F.lit(route.enabled), rooms=rooms, mentions=mentions
        )

    return F.coalesce(
        *(
            F.when(level == name, to_literal(route))
            for name, route in {**ROUTES, **routes}.items()
        )
    )


def build_notification_messages(alerts: DataFrame) -> DataFrame:
    """Add message columns to alerts keyed by ``origin`` and ``origin_id``."""
    payload = build_struct(
        title="job_name",
        message="detail",
        severity="severity",
        channels=F.lit([CHAT_CHANNEL]),
    )
    event_id = deterministic_event_id("origin", "origin_id")
    return alerts.withColumns(
        {
            "topic": F.lit(NOTIFICATION_TOPIC),
            "msg_key": notification_key("severity"),
            "msg_value": encode(
                event_id,
                F.lit(DEFAULT_EVENT_TYPE),
                "raised_at",
                to_compact_json(payload),
            ),
            "subject": F.col("origin_id"),
            "send_order": F.struct("raised_at", "origin", "origin_id"),
        }
    )


def extract_notifications(decoded: DataFrame) -> DataFrame:
    """Select notification events with a non-null payload and add ``level``. Unknown severities default to INFO."""
    severity = ascii_upper("data.severity")
    notifications = decoded.filter(
        (F.col("topic") == NOTIFICATION_TOPIC) & F.col("data").isNotNull()
    )
    return notifications.withColumn(
        "level", F.when(severity.isin(*ROUTES), severity).otherwise("INFO")
    )


def outbox_rows(decoded: DataFrame, routes: Mapping[str, Route] = ROUTES) -> DataFrame:
    """Return one row per notification, channel and room for enabled levels. Only the chat channel has rooms."""
    channels = F.array_distinct(F.coalesce("data.channels", F.lit([CHAT_CHANNEL])))
    channel_rows = (
        extract_notifications(decoded)
        .withColumn("channel", F.explode(channels))
        .filter(F.col("channel").isNotNull())
    )
    is_chat = F.col("channel") == CHAT_CHANNEL
    route = resolve_route(F.col("level"), routes)
    return channel_rows.filter(route["enabled"]).select(
        *POSITION_COLUMNS,
        "channel",
        F.explode(F.when(is_chat, route["rooms"]).otherwise(F.lit([""]))).alias("room"),
        "event_id",
        "level",
        F.when(
            is_chat & (F.size(route["mentions"]) > 0),
            F.array_join(route["mentions"], " "),
        ).alias("mention"),
        "data.title",
        "data.message",
    )
