"""Structured Streaming jobs with checkpoints.

Each ``start_*`` function starts a long-running query; each job named after a
result (``order_totals_stream`` and so on) drains the current input once with
an ``availableNow`` trigger into a fresh folder under ``spark.checkpoint.dir``
and returns the result as the job's sink holds it.
"""

from marketflow.streaming.alerts import alert_episodes_stream
from marketflow.streaming.catalog_search import catalog_file_to_search
from marketflow.streaming.moderation import catalog_moderation_stream
from marketflow.streaming.notifications import alert_notifications_stream
from marketflow.streaming.orders import order_totals_stream, order_totals_update_stream
from marketflow.streaming.topics import document_index_stream, topic_mirror_stream

__all__ = [
    "alert_episodes_stream",
    "alert_notifications_stream",
    "catalog_file_to_search",
    "catalog_moderation_stream",
    "document_index_stream",
    "order_totals_stream",
    "order_totals_update_stream",
    "topic_mirror_stream",
]
