"""Every job with reference SQL agrees with DuckDB, on the regular data and on
the small copy with nulls, repeated rows and repeated keys."""

import pytest

from marketflow import streaming
from marketflow.plans import catalog, commands, moderation, monitoring, orders, sales, search, topics
from tests import oracle

CASES = [
    (catalog.catalog_ingest, catalog.CATALOG_INGEST_SQL),
    (catalog.catalog_line_validation, catalog.CATALOG_LINE_VALIDATION_SQL),
    (catalog.resent_products, catalog.RESENT_PRODUCTS_SQL),
    (catalog.document_index, catalog.DOCUMENT_INDEX_SQL),
    (catalog.product_price_history, catalog.PRODUCT_PRICE_HISTORY_SQL),
    (catalog.current_catalog_merge, catalog.CURRENT_CATALOG_MERGE_SQL),
    (catalog.category_order_units, catalog.CATEGORY_ORDER_UNITS_SQL),
    (monitoring.hourly_target_availability, monitoring.HOURLY_TARGET_AVAILABILITY_SQL),
    (catalog.field_inventory, catalog.FIELD_INVENTORY_SQL),
    (moderation.banned_products_report, moderation.BANNED_PRODUCTS_REPORT_SQL),
    (moderation.orders_for_banned_products, moderation.ORDERS_FOR_BANNED_PRODUCTS_SQL),
    (monitoring.metric_latest_values, monitoring.METRIC_LATEST_VALUES_SQL),
    (moderation.catalog_moderation, moderation.CATALOG_MODERATION_SQL),
    (moderation.banned_terms, moderation.BANNED_TERMS_SQL),
    (moderation.term_hit_counts, moderation.TERM_HIT_COUNTS_SQL),
    (moderation.term_change_impact, moderation.TERM_CHANGE_IMPACT_SQL),
    (moderation.part_catalog_moderation, moderation.PART_CATALOG_MODERATION_SQL),
    (orders.order_decode, orders.ORDER_DECODE_SQL),
    (orders.units_per_product, orders.UNITS_PER_PRODUCT_SQL),
    (orders.order_stats_records, orders.ORDER_STATS_RECORDS_SQL),
    (orders.top_products, orders.TOP_PRODUCTS_SQL),
    (orders.late_orders, orders.LATE_ORDERS_SQL),
    (orders.hourly_order_units, orders.HOURLY_ORDER_UNITS_SQL),
    (orders.order_quarantine, orders.ORDER_QUARANTINE_SQL),
    (orders.orders_unknown_products, orders.ORDERS_UNKNOWN_PRODUCTS_SQL),
    (orders.lineitem_units_per_product, orders.LINEITEM_UNITS_PER_PRODUCT_SQL),
    (commands.command_validation, commands.COMMAND_VALIDATION_SQL),
    (commands.order_command_events, commands.ORDER_COMMAND_EVENTS_SQL),
    (commands.recommendation_command_events, commands.RECOMMENDATION_COMMAND_EVENTS_SQL),
    (commands.client_order_totals, commands.CLIENT_ORDER_TOTALS_SQL),
    (commands.view_event_recommendation_requests, commands.VIEW_EVENT_RECOMMENDATION_REQUESTS_SQL),
    (topics.topic_mirror, topics.TOPIC_MIRROR_SQL),
    (topics.duplicate_deliveries, topics.DUPLICATE_DELIVERIES_SQL),
    (topics.topic_end_offsets, topics.TOPIC_END_OFFSETS_SQL),
    (topics.topic_hourly_volume, topics.TOPIC_HOURLY_VOLUME_SQL),
    (topics.recommendation_requests_per_user, topics.RECOMMENDATION_REQUESTS_PER_USER_SQL),
    (monitoring.target_up_samples, monitoring.TARGET_UP_SAMPLES_SQL),
    (monitoring.target_tick_summary, monitoring.TARGET_TICK_SUMMARY_SQL),
    (monitoring.instance_down_episodes, monitoring.INSTANCE_DOWN_EPISODES_SQL),
    (monitoring.job_outage_episodes, monitoring.JOB_OUTAGE_EPISODES_SQL),
    (monitoring.alert_rule_episodes, monitoring.ALERT_RULE_EPISODES_SQL),
    (monitoring.episode_summary, monitoring.EPISODE_SUMMARY_SQL),
    (monitoring.jmx_relabel, monitoring.JMX_RELABEL_SQL),
    (monitoring.event_health_alerts, monitoring.EVENT_HEALTH_ALERTS_SQL),
    (search.part_name_search, search.PART_NAME_SEARCH_SQL),
    (search.part_wildcard_search, search.PART_WILDCARD_SEARCH_SQL),
    (search.part_boolean_search, search.PART_BOOLEAN_SEARCH_SQL),
    (search.part_phrase_search, search.PART_PHRASE_SEARCH_SQL),
    (search.part_fuzzy_search, search.PART_FUZZY_SEARCH_SQL),
    (search.documents_bm25_top10, search.DOCUMENTS_BM25_TOP10_SQL),
    (sales.daily_product_revenue, sales.DAILY_PRODUCT_REVENUE_SQL),
    (topics.stream_lag_report, topics.STREAM_LAG_REPORT_SQL),
]

STREAM_CASES = [
    (streaming.catalog_moderation_stream, moderation.CATALOG_MODERATION_IN_FORCE_SQL),
    (streaming.order_totals_stream, orders.UNITS_PER_PRODUCT_SQL),
    (streaming.order_totals_update_stream, orders.UNITS_AND_ORDERS_PER_PRODUCT_SQL),
    (streaming.topic_mirror_stream, topics.TOPIC_MIRROR_SQL),
    (streaming.document_index_stream, catalog.DOCUMENT_INDEX_SQL),
    (streaming.alert_episodes_stream, monitoring.INSTANCE_DOWN_EPISODES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = oracle.data_dir(scale)
    oracle.compare(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_matches_reference_sql(spark, scale, job, sql):
    folder = oracle.data_dir(scale)
    oracle.compare(job(spark, folder), sql, folder)
