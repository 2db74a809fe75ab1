"""DuckDB reference queries for the exact values that the jobs in :mod:`millpond.plans.estimates` approximate."""

from millpond.plans.shared_sql import SHARED_CTES, json_string

EXACT_CHANGED_RECORDS = f"""{SHARED_CTES}
    SELECT topic, tenant, period, count(*) AS row_count, count(DISTINCT _id) AS record_count
    FROM (SELECT topic, tenant, _id, unnest([strftime(n.msg_time, '%Y-%m-%d'), batch, 'all']) AS period
          FROM notice n JOIN change_feed USING (topic, msg_partition, msg_offset))
    GROUP BY ALL"""

FEED_LAGS = f"""{SHARED_CTES}
    SELECT topic, batch AS period, list(epoch_us(msg_time) - epoch_us(published_at)) AS lags
    FROM notice WHERE published_at IS NOT NULL GROUP BY ALL"""

KEY_COUNTS = """
    SELECT topic, msg_key, count(*) AS key_rows, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_rows
    FROM change_feed WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""

DAILY_VOLUME = """
    SELECT topic, msg_partition, msg_time::DATE AS feed_day, count(DISTINCT msg_offset) AS message_count
    FROM change_feed GROUP BY ALL"""

# Baseline prediction: the fraction of earlier forms from the same network type that arrived late.
LATE_SHARE_BY_NETWORK = f"""{SHARED_CTES},
    labelled AS (
        SELECT _id AS form_id, tenant, {json_string("doc", "form.meta.network")} AS network,
               saved_at > record_time + INTERVAL 24 HOUR AS is_late,
               saved_at >= date_trunc('month', max(saved_at) OVER ()) AS held_out
        FROM record WHERE topic = 'form-sql' AND complete)
    SELECT form_id, tenant, is_late,
           coalesce(avg(is_late::INT) FILTER (WHERE NOT held_out) OVER (PARTITION BY network),
                    avg(is_late::INT) FILTER (WHERE NOT held_out) OVER ()) AS late_share
    FROM labelled QUALIFY held_out AND late_share IS NOT NULL"""
