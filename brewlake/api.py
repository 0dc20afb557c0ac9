"""The user-level API in one place: ``from brewlake.api import *``.

Everything here is a plain function over DataFrames or catalog names; the
modules listed beside each group hold the details.
"""

from brewlake.catalog import (  # databases, views, tables
    create_database,
    create_table,
    drop_table,
    external_table,
    list_databases,
    register_view,
    use_database,
)
from brewlake.functions.emails import email_key  # case- and accent-insensitive email keys
from brewlake.functions.skew import frequent_keys, salted_join  # hot keys
from brewlake.operators.approx import (  # sketches
    daily_active_customers,
    distinct_customers_per_store,
    heavy_hitters,
    rating_quantiles_per_item,
)
from brewlake.operators.customers import (  # customer identity
    crm_as_customer_dimension,
    customer_profile_changes,
    duplicate_customer_ids,
    duplicate_emails,
    identity_clusters,
    reconcile_emails,
)
from brewlake.operators.enrich import (  # the enrichment join
    customer_dimension,
    dropped_rating_events,
    enrich,
    enrich_all_events,
    enrich_store_item,
    extract_customer_ratings,
    rating_band_facts,
    rating_customer_facts,
)
from brewlake.operators.events import (  # event log
    conform_event_kinds,
    conform_events,
    count_rows,
    dedupe_first_arrival,
    event_counts_by_tag,
    filter_event_type,
    filter_event_types,
    latest_events,
    preview,
    rating_records,
    sample_by_tag,
)
from brewlake.operators.gold import (  # gold aggregates
    customer_last_activity,
    customer_rating_days,
    customer_rating_drift,
    customer_rating_summary,
    daily_store_ratings,
    join_cohort_activity,
    late_event_audit,
    membership_summary,
    points_band,
    ratings_by_points_band,
    state_city_rollup,
    store_item_ratings,
    store_member_share,
    store_rating_alerts,
    store_rating_histogram,
    summarize_ratings,
    top_items_per_store,
    top_rated_stores,
    weekly_rating_trend,
    weekly_store_rating_trend,
)
from brewlake.operators.history import profile_versions, ratings_with_profile_version  # profile history
from brewlake.operators.ids import assign_ids  # consecutive ids
from brewlake.operators.models import recommend_items, segment_customers  # models
from brewlake.operators.quality import (  # row rules
    broken_rules,
    check_product_rows,
    check_rows,
    check_signup_rows,
    event_quarantine_reasons,
)
from brewlake.operators.records import (  # record shaping
    chain_transforms,
    check_unique,
    conform_customers,
    conform_records,
    parse_timestamps,
    project_dimension,
)
from brewlake.operators.sessions import customer_sessions, sessionize  # sessions
from brewlake.operators.signups import (  # constrained load
    apply_defaults,
    apply_signup_defaults,
    batch_verdicts,
    load_constrained,
    load_constrained_table,
)
from brewlake.plans.jobs import (  # batch jobs
    backfill_days,
    bronze_to_silver,
    merge_increments,
    quarantine_events,
    refresh_snapshot,
    silver_to_gold,
    upsert,
)
from brewlake.plans.snapshots import export_customers, snapshot_jdbc  # relational copies
from brewlake.sinks import (  # writes
    drop_old_partitions,
    drop_old_versions,
    publish_partitions,
    replace_partitions,
    save_append,
    save_error_if_exists,
    save_ignore,
    save_overwrite,
    save_table,
    truncate_and_load,
)
from brewlake.sources.delimited import (  # delimited files
    parse_product_lines,
    product_rows,
    scan_csv,
    scan_delimited,
    scan_with_stored_schema,
)
from brewlake.sources.jdbc import JdbcConnection, RangeSplit, scan_jdbc, write_jdbc  # JDBC
from brewlake.sources.tables import read_table, require_table, scan_table  # tables
from brewlake.streaming.streams import (  # streams
    bronze_to_silver_stream,
    current_rating_counts,
    customer_rating_counts_stream,
    dedup_events_stream,
    final_store_windows_stream,
    json_ingest_stream,
    store_rating_windows,
    store_rating_windows_stream,
)

__all__ = [name for name in dir() if not name.startswith("_")]
