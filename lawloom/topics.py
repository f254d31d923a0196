"""Message log topics, their settings, and the allowed values of event envelope fields."""

LAW_TOPIC = "legal-law-events"
CONTENT_TOPIC = "legal-content-events"
ARTICLE_TOPIC = "legal-article-events"
STATUS_TOPIC = "legal-batch-status"
NOTIFICATION_TOPIC = "legal-notifications"
LAW_CHANGE_TOPIC = "legal-cdc-laws"

DATA_TOPICS = (LAW_TOPIC, CONTENT_TOPIC, ARTICLE_TOPIC)

# Consumer groups for the data topics, one per blue/green environment of the law store.
CONSUMER_GROUPS = ("blue", "green")

# Partition counts of the topics that the jobs write to.
PARTITION_COUNTS = {
    LAW_TOPIC: 3,
    CONTENT_TOPIC: 6,
    ARTICLE_TOPIC: 12,
    STATUS_TOPIC: 1,
    NOTIFICATION_TOPIC: 2,
}
DEFAULT_PARTITION_COUNT = 3

# A topic whose partition count changes is replaced by one with this suffix.
SUCCESSOR_SUFFIX = "-v2"

BATCH_STARTED = "BATCH_STARTED"
BATCH_COMPLETED = "BATCH_COMPLETED"
BATCH_FAILED = "BATCH_FAILED"

# The valid values of an envelope's event_type and message_status.
EVENT_TYPES = (
    *(
        f"{entity}_{operation}"
        for entity in ("LAW", "CONTENT", "ARTICLE")
        for operation in ("CREATED", "UPDATED", "DELETED")
    ),
    BATCH_STARTED,
    BATCH_COMPLETED,
    BATCH_FAILED,
)
MESSAGE_STATUSES = ("PENDING", "PROCESSING", "COMPLETED", "FAILED", "RETRY")
