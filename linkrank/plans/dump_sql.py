"""Expected-result SQL (DuckDB dialect) for the dump jobs that need no HTML parsing."""

from __future__ import annotations

SPLIT_PAGE_RECORDS = """
SELECT dump_file, line_no,
       CASE WHEN strpos(value, ':') > 0 THEN substr(value, 1, strpos(value, ':') - 1) END AS node_id,
       CASE WHEN strpos(value, ':') > 0 THEN substr(value, strpos(value, ':') + 1) END AS html,
       CASE WHEN strpos(value, ':') = 0 THEN 'no_separator' END AS error
FROM dump_lines
"""

FILTER_PAGE_NAMES = """
WITH s AS (
    SELECT dump_file, line_no,
           CASE WHEN strpos(value, ':') > 0 THEN substr(value, 1, strpos(value, ':') - 1) END AS node_id
    FROM dump_lines
)
SELECT dump_file, line_no, node_id,
       CASE WHEN node_id IS NULL THEN 'no_separator'
            WHEN node_id = '' OR strpos(node_id, '~') > 0 THEN 'bad_name' END AS error
FROM s
"""

REPEATED_DUMP_LINES = """
SELECT CASE WHEN strpos(value, ':') > 0 THEN substr(value, 1, strpos(value, ':') - 1) END AS node_id,
       count(*) AS n_copies, octet_length(encode(value)) AS value_bytes
FROM dump_lines GROUP BY value HAVING count(*) >= 2
"""
