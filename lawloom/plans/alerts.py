"""Generate human-readable alerts from failures and completed jobs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import ColumnLike, as_column, alias_columns, or_default
from lawloom.functions.measures import health_window_start, is_degraded
from lawloom.functions.text import render_template, parse_unsigned_int
from lawloom.functions.times import decimal_seconds_between
from lawloom.operators.api_payloads import get_failed_calls
from lawloom.operators.envelope import POSITION_COLUMNS, events
from lawloom.operators.frames import union_all
from lawloom.operators.job_status import job_time
from lawloom.operators.notifications import (
    NOTIFICATION_PAYLOAD,
    build_notification_messages,
    extract_notifications,
)
from lawloom.sources.job_ledger import read_ledger
from lawloom.sources.producer import send_and_return
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import NOTIFICATION_TOPIC

# Default chat message templates for the five alert types.
TEMPLATES = {
    "error_alert": (
        "🚨 *데이터 파이프라인 오류 발생*\n\n"
        "*시간:* {timestamp}\n*작업:* {job_name}\n*오류:* {error_message}\n*상세:* {error_details}\n\n"
        "즉시 확인이 필요합니다.\n"
    ),
    "batch_success": (
        "✅ *배치 작업 완료*\n\n"
        "*시간:* {timestamp}\n*작업:* {job_name}\n*처리된 법령:* {processed_laws}개\n"
        "*처리된 조항:* {processed_articles}개\n*소요 시간:* {duration}\n"
    ),
    "batch_failure": (
        "❌ *배치 작업 실패*\n\n"
        "*시간:* {timestamp}\n*작업:* {job_name}\n*오류:* {error_message}\n"
        "*처리된 법령:* {processed_laws}개\n*오류 수:* {error_count}개\n\n"
        "관리자 확인이 필요합니다.\n"
    ),
    "critical_alert": "🔥 *긴급 알림*\n\n*시간:* {timestamp}\n*메시지:* {message}\n\n즉시 대응이 필요합니다!\n",
    "api_health_warning": (
        "⚠️ *API 상태 경고*\n\n"
        "*시간:* {timestamp}\n*API:* {api_name}\n*상태:* {status}\n"
        "*응답 시간:* {response_time}ms\n*오류:* {error_message}\n"
    ),
}
# One-line summary for each alert type, also used as the fallback for a missing or empty template.
FALLBACK_TEMPLATES = {
    "error_alert": "오류 발생: {error_message}",
    "batch_success": "배치 작업 완료: {job_name}",
    "batch_failure": "배치 작업 실패: {job_name}",
    "critical_alert": "🔥 긴급: {message}",
    "api_health_warning": "⚠️ API 상태 경고: {api_name} - {status}",
}
TEMPLATE_LEVELS = {
    "error_alert": "ERROR",
    "batch_success": "INFO",
    "batch_failure": "ERROR",
    "critical_alert": "CRITICAL",
    "api_health_warning": "WARNING",
}
# Placeholder for unknown values.
UNKNOWN = "알 수 없음"


def error_alert_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send a notification for every failed API call, store operation and job.

    A failed validation is a warning; everything else is an error.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    columns = [
        "origin",
        "origin_id",
        "job_name",
        "severity",
        "detail",
        "raised_at",
        "msg_key",
        "msg_value",
    ]
    messages = build_notification_messages(_get_failure_alerts(warehouse))
    return send_and_return(log or outgoing_log(warehouse), messages, columns, now)


def alert_template_render(
    spark: SparkSession, data_dir: str, *, templates: Mapping[str, str] | None = None
) -> DataFrame:
    """Render each alert's chat message from its template.

    Alerts come from failed API calls, completed jobs, critical notifications, and 30-minute windows in which
    an endpoint was degraded. Template precedence is the ``templates`` argument, then the ``alert_templates``
    table, then the defaults. Alert types without a template use their one-line ``summary`` as ``text``.
    """
    warehouse = Warehouse(spark, data_dir)
    if templates is None:
        templates_df = warehouse.read_or_empty("alert_templates").filter(
            F.col("template_key").isin(*TEMPLATES)
        )
        templates = (
            dict(templates_df.groupBy("template_key").agg(F.max("template")).collect())
            or TEMPLATES
        )
    responses = warehouse.read("api_responses")
    jobs = read_ledger(warehouse)

    def render_alerts(
        alert_type: str,
        df: DataFrame,
        origin_id: ColumnLike,
        raised_at: ColumnLike,
        **values: ColumnLike,
    ) -> DataFrame:
        values["timestamp"] = F.substring_index(
            as_column(raised_at).cast("string"), ".", 1
        )
        return df.select(
            *alias_columns(
                template=F.lit(alert_type),
                origin_id=as_column(origin_id).cast("string"),
                level=F.lit(TEMPLATE_LEVELS[alert_type]),
                raised_at=raised_at,
                summary=render_template(FALLBACK_TEMPLATES[alert_type], values),
                text=render_template(
                    templates.get(alert_type) or FALLBACK_TEMPLATES[alert_type], values
                ),
            )
        )

    call_values = {
        "job_name": F.concat(F.lit("API-"), "endpoint"),
        "error_message": "error_class",
        "error_details": F.coalesce("error_message", "error_class"),
    }
    job_values = _job_template_values()
    health_values = {
        "api_name": "endpoint",
        "status": F.lit("degraded"),
        "response_time": or_default(F.floor("response_ms").cast("string"), UNKNOWN),
        "error_message": "last_error",
    }
    notifications = extract_notifications(
        events(
            warehouse.read("topic_log"),
            [NOTIFICATION_TOPIC],
            NOTIFICATION_PAYLOAD,
            "data",
        )
    )
    critical_df = notifications.filter(F.col("level") == "CRITICAL")
    message = F.coalesce("data.message", "data.title")
    window_id = F.concat_ws("@", "endpoint", F.col("window_start").cast("string"))
    return union_all(
        [
            render_alerts(
                "error_alert",
                get_failed_calls(responses),
                "response_id",
                "fetched_at",
                **call_values,
            ),
            render_alerts(
                "batch_success",
                jobs.filter(F.col("status") == "SUCCESS"),
                "job_id",
                job_time(),
                **job_values,
            ),
            render_alerts(
                "batch_failure",
                jobs.filter(F.col("status") == "FAILED"),
                "job_id",
                job_time(),
                **job_values,
            ),
            render_alerts(
                "critical_alert",
                critical_df,
                F.concat_ws(":", *POSITION_COLUMNS),
                "event_time",
                message=message,
            ),
            render_alerts(
                "api_health_warning",
                _find_degraded_endpoints(responses),
                window_id,
                "window_start",
                **health_values,
            ),
        ]
    )


def _get_failure_alerts(warehouse: Warehouse) -> DataFrame:
    def build_alerts(
        origin: str, df: DataFrame, id_column: str, **columns: ColumnLike
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                origin=F.lit(origin),
                origin_id=F.col(id_column).cast("string"),
                **columns,
            )
        )

    failed_calls = get_failed_calls(warehouse.read("api_responses"))
    failed_writes = warehouse.read("processing_logs").filter(F.col("status") == "error")
    failed_jobs = read_ledger(warehouse).filter(F.col("status") == "FAILED")
    call_name = F.concat(F.lit("API-"), "endpoint")
    write_name = F.concat(F.lit("DB-"), "action")
    is_validation = F.col("job_type") == "VALIDATION"
    job_name = F.when(is_validation, "Data-laws").otherwise(F.col("job_type"))
    severity = F.when(is_validation, "warning")
    failures = [
        build_alerts(
            "api",
            failed_calls,
            "response_id",
            job_name=call_name,
            detail="error_message",
            raised_at="fetched_at",
        ),
        build_alerts(
            "store",
            failed_writes,
            "id",
            job_name=write_name,
            detail="error_message",
            raised_at="logged_at",
        ),
        build_alerts(
            "job",
            failed_jobs,
            "job_id",
            job_name=job_name,
            detail="error_details",
            raised_at=job_time(),
            severity=severity,
        ),
    ]
    return union_all(failures).fillna({"severity": "error"})


def _job_template_values() -> dict[str, ColumnLike]:
    seconds = F.floor(decimal_seconds_between("start_time", "end_time"))
    return {
        "job_name": "job_id",
        "error_message": "error_details",
        "duration": F.when(
            seconds >= 0, F.concat(seconds.cast("string"), F.lit("초"))
        ).otherwise(UNKNOWN),
        **{
            counter: parse_unsigned_int(counter, 0)
            for counter in ("processed_laws", "processed_articles", "error_count")
        },
    }


def _find_degraded_endpoints(responses: DataFrame) -> DataFrame:
    calls = responses.select(
        "response_id", "endpoint", "fetched_at", "response_ms", "error_class"
    ).distinct()
    failed_id = F.when(F.col("error_class").isNotNull(), F.col("response_id"))
    window_stats = calls.groupBy("endpoint", health_window_start("fetched_at")).agg(
        *alias_columns(
            is_degraded=is_degraded(F.count("error_class"), F.count("*")),
            response_ms=F.avg("response_ms"),
            last_error=F.max_by("error_class", failed_id),
        )
    )
    return window_stats.filter("is_degraded")
