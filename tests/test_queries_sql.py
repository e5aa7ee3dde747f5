"""Each job with a SQL statement of its result matches DuckDB on the shared tables.

Runs at sf0.01 and on the ``odd`` tables (nulls, repeated rows and keys).
"""

import os

import pytest

from skein.plans import activity, members, messages, numbers, orders, streams, text
from tests.oracle import bags, duck

CASES = [
    ("order_amounts", orders.order_amounts, orders.ORDER_AMOUNTS_SQL),
    ("order_amounts_reduce_side", orders.order_amounts_reduce_side, orders.ORDER_AMOUNTS_SQL),
    ("orders_grouped_by_product", orders.orders_grouped_by_product, orders.ORDERS_GROUPED_BY_PRODUCT_SQL),
    ("tagged_union", orders.tagged_union, orders.TAGGED_UNION_SQL),
    ("product_group_grid", orders.product_group_grid, orders.PRODUCT_GROUP_GRID_SQL),
    ("orders_without_product", orders.orders_without_product, orders.ORDERS_WITHOUT_PRODUCT_SQL),
    ("user_order_totals", orders.user_order_totals, orders.USER_ORDER_TOTALS_SQL),
    ("top_products_by_amount", orders.top_products_by_amount, orders.TOP_PRODUCTS_BY_AMOUNT_SQL),
    ("validate_order_rows", orders.validate_order_rows, orders.VALIDATE_ORDER_ROWS_SQL),
    ("sequence_file_round_trip", orders.sequence_file_round_trip, orders.SEQUENCE_FILE_ROUND_TRIP_SQL),
    ("log_range_read", messages.log_range_read, messages.LOG_RANGE_READ_SQL),
    ("advance_offsets", messages.advance_offsets, messages.ADVANCE_OFFSETS_SQL),
    ("dedupe_log_messages", messages.dedupe_log_messages, messages.DEDUPE_LOG_MESSAGES_SQL),
    ("offset_gaps", messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    ("partition_lag", messages.partition_lag, messages.PARTITION_LAG_SQL),
    ("log_partition_summary", messages.log_partition_summary, messages.LOG_PARTITION_SUMMARY_SQL),
    ("top_message_keys", messages.top_message_keys, messages.TOP_MESSAGE_KEYS_SQL),
    ("watched_key_message_counts", messages.watched_key_message_counts, messages.WATCHED_KEY_MESSAGE_COUNTS_SQL),
    ("message_days", messages.message_days, messages.MESSAGE_DAYS_SQL),
    ("malformed_messages", messages.malformed_messages, messages.MALFORMED_MESSAGES_SQL),
    ("daily_message_counts", messages.daily_message_counts, messages.DAILY_MESSAGE_COUNTS_SQL),
    ("daily_event_type_counts", messages.daily_event_type_counts, messages.DAILY_EVENT_TYPE_COUNTS_SQL),
    ("billing_daily_amounts", messages.billing_daily_amounts, messages.BILLING_DAILY_AMOUNTS_SQL),
    ("late_message_counts", messages.late_message_counts, messages.LATE_MESSAGE_COUNTS_SQL),
    ("message_day_load", messages.message_day_load, messages.MESSAGE_DAY_LOAD_SQL),
    ("day_range_read", messages.day_range_read, messages.DAY_RANGE_READ_SQL),
    ("compact_day_table", messages.compact_day_table, messages.COMPACT_DAY_TABLE_SQL),
    ("stream_load_by_day", streams.stream_load_by_day, messages.STREAM_LOAD_BY_DAY_SQL),
    ("stream_daily_counts", streams.stream_daily_counts, messages.STREAM_DAILY_COUNTS_SQL),
    ("parse_integer_lines", numbers.parse_integer_lines, numbers.PARSE_INTEGER_LINES_SQL),
    ("total_sort", numbers.total_sort, numbers.TOTAL_SORT_SQL),
    ("top_ten", numbers.top_ten, numbers.TOP_TEN_SQL),
    ("partition_by_leading_integer", numbers.partition_by_leading_integer, numbers.PARTITION_BY_LEADING_INTEGER_SQL),
    ("group_distinct_count", members.group_distinct_count, members.GROUP_DISTINCT_COUNT_SQL),
    ("member_group_memberships", members.member_group_memberships, members.MEMBER_GROUP_MEMBERSHIPS_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("top_words", text.top_words, text.TOP_WORDS_SQL),
    ("token_file_counts", text.token_file_counts, text.TOKEN_FILE_COUNTS_SQL),
    ("distinct_tokens", text.distinct_tokens, text.DISTINCT_TOKENS_SQL),
    ("line_count", text.line_count, text.LINE_COUNT_SQL),
    ("line_counter", text.line_counter, text.LINE_COUNTER_SQL),
    ("duplicate_line_counts", text.duplicate_line_counts, text.DUPLICATE_LINE_COUNTS_SQL),
    ("per_file_line_counts", text.per_file_line_counts, text.PER_FILE_LINE_COUNTS_SQL),
    ("line_offsets", text.line_offsets, text.LINE_OFFSETS_SQL),
    ("dense_line_ids", text.dense_line_ids, text.DENSE_LINE_IDS_SQL),
    ("range_counts", text.range_counts, text.RANGE_COUNTS_SQL),
    ("hourly_line_counts", text.hourly_line_counts, text.HOURLY_LINE_COUNTS_SQL),
    ("bin_by_tool", text.bin_by_tool, text.BIN_BY_TOOL_SQL),
    ("tool_bin_counts", text.tool_bin_counts, text.TOOL_BIN_COUNTS_SQL),
    ("compress_compact", text.compress_compact, text.COMPRESS_COMPACT_SQL),
    ("token_rows", text.token_rows, text.TOKEN_ROWS_SQL),
    ("fan_out_by_offset", text.fan_out_by_offset, text.FAN_OUT_BY_OFFSET_SQL),
    ("key_partition_conflicts", messages.key_partition_conflicts, messages.KEY_PARTITION_CONFLICTS_SQL),
    ("daily_topic_bytes", messages.daily_topic_bytes, messages.DAILY_TOPIC_BYTES_SQL),
    ("broker_batch_load", messages.broker_batch_load, messages.BROKER_BATCH_LOAD_SQL),
    ("day_table_backfill", messages.day_table_backfill, messages.DAY_TABLE_BACKFILL_SQL),
    ("stream_loaded_messages", streams.stream_loaded_messages, messages.STREAM_LOADED_MESSAGES_SQL),
    ("latest_key_messages", messages.latest_key_messages, messages.LATEST_KEY_MESSAGES_SQL),
    ("device_sessions", messages.device_sessions, messages.DEVICE_SESSIONS_SQL),
    ("inverted_index", text.inverted_index, text.INVERTED_INDEX_SQL),
    ("clean_order_report", orders.clean_order_report, orders.CLEAN_ORDER_REPORT_SQL),
    ("products_bought_together", orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("purchase_last_search", activity.purchase_last_search, activity.PURCHASE_LAST_SEARCH_SQL),
    ("purchase_paths", activity.purchase_paths, activity.PURCHASE_PATHS_SQL),
    ("failed_check_events", activity.failed_check_events, activity.FAILED_CHECK_EVENTS_SQL),
    ("device_status_history", activity.device_status_history, activity.DEVICE_STATUS_HISTORY_SQL),
    ("linked_devices", activity.linked_devices, activity.LINKED_DEVICES_SQL),
    ("delivery_delay_percentiles", activity.delivery_delay_percentiles, activity.DELIVERY_DELAY_PERCENTILES_SQL),
    ("top_search_results", activity.top_search_results, activity.TOP_SEARCH_RESULTS_SQL),
    ("order_amount_subtotals", orders.order_amount_subtotals, orders.ORDER_AMOUNT_SUBTOTALS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql):
    path, con = tables
    a, b, common = bags(job(spark, path), con, sql)
    assert common, name
    assert a == b, f"{name}: spark-only {list((a - b).items())[:3]} sql-only {list((b - a).items())[:3]}"
