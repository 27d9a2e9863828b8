"""Jobs over the client command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import commands as cmd
from marketflow.operators import orders as order_ops
from marketflow.sources.tables import read_table


def client_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client command log, one row per command_id."""
    return cmd.distinct_commands(read_table(spark, data_dir, "client_commands"))


def order_command_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders-topic records built from client order commands."""
    orders = cmd.order_commands(client_commands(spark, data_dir))
    events = order_ops.order_events(
        orders, F.col("productId"), F.col("quantity"), F.unix_seconds(F.col("issued_at"))
    )
    return events.select("command_id", "key", "value")


def recommendation_command_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """recommendations-topic request records built from recommend commands."""
    recs = cmd.recommend_commands(client_commands(spark, data_dir))
    return order_ops.recommendation_requests(recs, F.col("user")).select("command_id", "key", "value")


def command_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every command with its name and validation status."""
    return cmd.validate(client_commands(spark, data_dir)).select("command_id", "command", "status")


def client_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client order commands -> order events -> decoded orders -> totals.

    The events are decoded from their own JSON text, exactly as the order
    totals job decodes the orders topic, so both paths give equal totals.
    """
    events = order_command_events(spark, data_dir)
    decoded = order_ops.decode_orders(events)
    return order_ops.order_totals(decoded, with_count=True)


def view_event_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation request records built from view events."""
    events = read_table(spark, data_dir, "events").where(F.col("event_type") == "view")
    user = F.concat(F.lit("user"), F.col("user_id").cast("string"))
    reqs = order_ops.recommendation_requests(events, user)
    return reqs.select(user.alias("user"), "value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.  A quantity argument is an optional
# sign and decimal digits, surrounding white space ignored, fitting 32 bits.

COMMANDS_SQL = """
cmds AS (SELECT DISTINCT ON (command_id) command_id, issued_at, host, argv FROM client_commands),
cmd_args AS (
  SELECT command_id, issued_at, argv, len(argv) AS n,
    CASE WHEN len(argv) >= 1 THEN argv[1] END AS a0,
    CASE WHEN len(argv) >= 2 THEN argv[2] END AS a1,
    CASE WHEN len(argv) >= 3 THEN argv[3] END AS a2
  FROM cmds
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(a2, '\\s*[+-]?[0-9]+\\s*')
                  AND TRY_CAST(trim(a2, ' \t\n\r\x0b\x0c') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                 THEN CAST(TRY_CAST(trim(a2, ' \t\n\r\x0b\x0c') AS HUGEINT) AS INTEGER) END AS qty
  FROM cmd_args
)
"""

COMMAND_VALIDATION_SQL = (
    "WITH " + COMMANDS_SQL
    + """SELECT command_id, a0 AS command,
  CASE WHEN a0 IS NULL OR a0 NOT IN ('order', 'search', 'recommend') THEN 'unknown_command'
       WHEN (a0 = 'order' AND n < 3) OR (a0 IN ('search', 'recommend') AND n < 2) THEN 'missing_argument'
       WHEN a0 = 'order' AND qty IS NULL THEN 'bad_quantity'
       ELSE 'ok' END AS status
FROM parsed"""
)

CLIENT_ORDER_TOTALS_SQL = (
    "WITH " + COMMANDS_SQL
    + """SELECT a1 AS productId, CAST(SUM(qty) AS BIGINT) AS totalQuantity, COUNT(*) AS orders
FROM parsed WHERE a0 = 'order' GROUP BY a1"""
)

VIEW_EVENT_RECOMMENDATION_REQUESTS_SQL = """
SELECT 'user' || CAST(user_id AS VARCHAR) AS "user",
  CASE WHEN user_id IS NULL THEN '{"action":"recommendation_request"}'
       ELSE '{"user":"user' || CAST(user_id AS VARCHAR) || '","action":"recommendation_request"}' END AS value
FROM events WHERE event_type = 'view'
"""

ORDER_COMMAND_EVENTS_SQL = (
    "WITH " + COMMANDS_SQL
    + """SELECT command_id, CAST(NULL AS VARCHAR) AS "key",
  '{' || concat_ws(',',
    CASE WHEN a1 IS NOT NULL THEN '"productId":' || to_json(a1) END,
    CASE WHEN qty IS NOT NULL THEN '"quantity":' || CAST(qty AS VARCHAR) END,
    '"timestamp":' || CAST(CAST(floor(epoch_us(issued_at) / 1000000) AS BIGINT) AS VARCHAR)) || '}' AS value
FROM parsed WHERE a0 = 'order'"""
)

RECOMMENDATION_COMMAND_EVENTS_SQL = (
    "WITH " + COMMANDS_SQL
    + """SELECT command_id, CAST(NULL AS VARCHAR) AS "key",
  '{' || concat_ws(',', CASE WHEN a1 IS NOT NULL THEN '"user":' || to_json(a1) END,
    '"action":"recommendation_request"') || '}' AS value
FROM parsed WHERE a0 = 'recommend'"""
)
