"""Schemas of the inputs and of the records exchanged between jobs."""

from __future__ import annotations

# Topic record as read from the message bus (key and value cast to text).
ENVELOPE = (
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
)

SCHEMAS = {
    "topic_records": ENVELOPE,
    "catalog_lines": "line_no bigint, line string",
    "term_list_versions": (
        "version int, saved_at timestamp, readable boolean, line_no int, line string"
    ),
    "client_commands": "command_id bigint, issued_at timestamp, host string, argv array<string>",
    "visit_commands": "command_id bigint, issued_at timestamp, host string, argv array<string>",
    "order_users": "partition int, offset bigint, user string",
    "committed_offsets": "job string, topic string, partition int, next_offset bigint, committed_at timestamp",
    "scrape_targets": "instance string, job string, cluster string",
    "scrape_log": "instance string, job string, ts timestamp, ok boolean, duration_ms double",
    "jmx_readings": "bean string, instance string, ts timestamp, value double",
}

# Output record types.
ORDER_TOTAL = "productId string, totalQuantity bigint"
PRODUCT = (
    "id string, name string, category string, price decimal(12,2), description string"
)
