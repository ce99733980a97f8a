"""Expected-result SQL (DuckDB dialect): what the update streams hold once the stream is consumed."""

from __future__ import annotations

_EVENTS = "events AS (SELECT DISTINCT update_id, page, action, html, edited_at, received_at FROM page_updates)"

STREAM_DEDUPE_UPDATES = f"WITH {_EVENTS} SELECT * FROM events"

STREAM_PAGE_STATE_UPSERT = f"""WITH {_EVENTS},
latest AS (SELECT page, arg_max(update_id, (edited_at, update_id)) AS update_id FROM events GROUP BY page)
SELECT e.page, e.update_id, e.edited_at, e.html
FROM latest JOIN events e USING (page, update_id) WHERE e.action = 'edit'"""

STREAM_EDITS_PER_HOUR = f"""WITH {_EVENTS}
SELECT time_bucket(INTERVAL 1 hour, edited_at AT TIME ZONE 'UTC') AS window_start,
       count(*) FILTER (WHERE action = 'edit') AS n_edits,
       count(*) FILTER (WHERE action = 'delete') AS n_deletes,
       count(DISTINCT page) AS n_pages
FROM events GROUP BY 1"""

STREAM_LATE_UPDATE_REPORT = f"""WITH {_EVENTS},
d AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(received_at) - epoch_us(edited_at) AS delay_us FROM events)
SELECT day, count(*) AS n_events, count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       max(floor(delay_us / 1000000))::BIGINT AS max_delay_seconds
FROM d GROUP BY day"""
