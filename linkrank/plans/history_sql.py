"""Expected-result SQL (DuckDB dialect) stating what the run-history jobs return."""

from __future__ import annotations

# A rank output line "(name,rank)" split at the last comma, with a numeric rank.
_PARSED = r"""
parsed AS (
    SELECT run_id, line_no,
           CASE WHEN ok THEN regexp_extract(value, '^\((.*),([^,]*)\)$', 1) END AS node_id,
           CASE WHEN ok THEN CAST(regexp_extract(value, '^\((.*),([^,]*)\)$', 2) AS DOUBLE) END AS rank
    FROM (
        SELECT *, regexp_matches(value, '^\((.*),([^,]*)\)$')
                  AND regexp_matches(regexp_extract(value, '^\((.*),([^,]*)\)$', 2),
                                     '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS ok
        FROM rank_runs
    )
)
"""

PARSE_RANK_OUTPUT_LINES = f"WITH {_PARSED} SELECT run_id, line_no, node_id, rank FROM parsed"

RANK_RUN_STABILITY = f"""WITH {_PARSED}
SELECT node_id, count(DISTINCT run_id) AS n_runs, min(rank) AS min_rank, max(rank) AS max_rank,
       min(line_no) AS best_line, max(line_no) AS worst_line
FROM parsed WHERE node_id IS NOT NULL GROUP BY node_id"""

COMPARE_RANK_RUNS = f"""WITH {_PARSED},
firsts AS (
    SELECT run_id, node_id, min(line_no) AS line_no, arg_min(rank, line_no) AS rank
    FROM parsed WHERE node_id IS NOT NULL GROUP BY run_id, node_id
),
common AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.node_id, a.line_no AS la, b.line_no AS lb,
           a.rank AS ra, b.rank AS rb
    FROM firsts a JOIN firsts b ON a.node_id = b.node_id AND a.run_id < b.run_id
),
ordered AS (SELECT *, lag(lb) OVER (PARTITION BY run_a, run_b ORDER BY la) AS prev_b FROM common)
SELECT run_a, run_b, count(*) AS n_common,
       count(*) FILTER (WHERE prev_b > lb) = 0 AS same_order,
       max(CASE WHEN greatest(abs(ra), abs(rb)) = 0 THEN 0.0
                ELSE abs(ra - rb) / greatest(abs(ra), abs(rb)) END) AS max_rel_diff
FROM ordered GROUP BY run_a, run_b"""
