"""Expected-result SQL (DuckDB dialect) stating what the anchor-feed jobs return.

Each constant is one query over tables registered under their own names
(``anchors``, ``namespaces``); the tests run it in DuckDB and compare it with
the Spark job of the same name. DuckDB's ``url_decode`` keeps ``+`` and lets
malformed escapes through, so the SQL turns ``+`` into a space first and finds
a malformed escape as a ``%`` left over once every ``%XX`` is removed.
"""

from __future__ import annotations

# URL decoding as the jobs do it: "+" is a space, and a high byte that is not
# part of valid UTF-8 becomes U+FFFD (DuckDB's url_decode would raise).
DECODE = (
    "coalesce(try(url_decode(replace(href, '+', ' '))), "
    "url_decode(regexp_replace(replace(href, '+', ' '), '%[89A-Fa-f][0-9A-Fa-f]', '\ufffd', 'g')))"
)

# The link rules and the anchor graph, shared by the queries below.
ANCHOR_GRAPH_CTES = rf"""
body AS (
    SELECT DISTINCT anchor_id, page, href FROM anchors
    WHERE container = 'bodyContent' AND href IS NOT NULL
),
checked AS (
    SELECT anchor_id, page, href,
           strpos(regexp_replace(href, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') > 0 AS bad
    FROM body
),
decoded AS (
    SELECT anchor_id, page, bad,
           CASE WHEN bad THEN NULL ELSE {DECODE} END AS decoded
    FROM checked
),
rejected AS (SELECT DISTINCT page FROM checked WHERE bad),
resolved AS (
    SELECT anchor_id, page, regexp_extract(decoded, '^\..*/([^~]+)\.html$', 1) AS target
    FROM decoded
    WHERE decoded IS NOT NULL AND page NOT IN (SELECT page FROM rejected)
      AND regexp_extract(decoded, '^\..*/([^~]+)\.html$', 1) <> ''
),
non_self AS (SELECT anchor_id, page, target FROM resolved WHERE target <> page),
graph_pages AS (
    SELECT DISTINCT page AS node_id FROM anchors
    WHERE page <> '' AND strpos(page, '~') = 0 AND page NOT IN (SELECT page FROM rejected)
),
edges AS (
    SELECT DISTINCT n.page AS src, n.target AS dst
    FROM non_self n JOIN graph_pages p ON n.page = p.node_id
),
nodes AS (SELECT node_id FROM graph_pages UNION SELECT dst FROM edges),
degrees AS (
    SELECT nodes.node_id, count(edges.dst) AS out_degree
    FROM nodes LEFT JOIN edges ON nodes.node_id = edges.src GROUP BY nodes.node_id
),
indegrees AS (
    SELECT nodes.node_id, count(edges.src) AS in_degree
    FROM nodes LEFT JOIN edges ON nodes.node_id = edges.dst GROUP BY nodes.node_id
)
"""


def _with(body: str) -> str:
    return f"WITH {ANCHOR_GRAPH_CTES}\n{body}"


DECODE_LINK_TARGETS = _with(
    "SELECT anchor_id, page, decoded, page IN (SELECT page FROM rejected) AS page_rejected FROM decoded"
)

DECODE_LINKS_KEEP_RAW = _with(
    f"""SELECT anchor_id, page,
       CASE WHEN bad THEN href ELSE {DECODE} END AS decoded, bad AS raw
FROM checked"""
)

RESOLVE_LINK_TARGETS = _with("SELECT anchor_id, page, target FROM resolved")

DROP_SELF_LINKS = _with("SELECT anchor_id, page, target FROM non_self")

DEDUPE_LINKS = _with(
    """SELECT page, list_sort(list(DISTINCT target)) AS links, count(DISTINCT target)::INT AS n_links
FROM non_self GROUP BY page"""
)

SELF_LINK_REPORT = _with(
    "SELECT page, count(*) AS n_self_links FROM resolved WHERE target = page GROUP BY page"
)

BAD_ESCAPE_PAGES = _with(
    "SELECT page, count(*) FILTER (WHERE bad) AS n_bad, count(*) AS n_body FROM checked GROUP BY page HAVING bool_or(bad)"
)

HREF_FORM_CENSUS = rf"""
WITH a AS (SELECT DISTINCT anchor_id, page, href, container FROM anchors),
c AS (
    SELECT anchor_id, page, href, container,
           strpos(regexp_replace(href, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') > 0 AS bad
    FROM a
),
classed AS (
    SELECT page,
      CASE WHEN href IS NULL THEN 'no_href'
           WHEN container IS DISTINCT FROM 'bodyContent' THEN 'outside_body'
           WHEN bad THEN 'bad_escape'
           WHEN regexp_extract({DECODE}, '^\..*/([^~]+)\.html$', 1) <> '' THEN 'resolved'
           ELSE 'unresolved' END AS class
    FROM c
)
SELECT class, count(*) AS n_anchors, count(DISTINCT page) AS n_pages FROM classed GROUP BY class
"""

CONTAINER_ANCHOR_COUNTS = """
WITH a AS (SELECT DISTINCT anchor_id, page, href, container FROM anchors)
SELECT container, count(*) AS n_anchors, count(DISTINCT page) AS n_pages,
       count(*) FILTER (WHERE href IS NULL) AS n_no_href
FROM a GROUP BY container
"""

REDELIVERED_ANCHORS = """
SELECT CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT anchor_id) AS n_anchors, count(*) - count(DISTINCT anchor_id) AS n_repeats
FROM anchors GROUP BY 1
"""

CRAWL_PAGE_SPANS = """
WITH a AS (SELECT DISTINCT anchor_id, page, container, seen_at FROM anchors)
SELECT page, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_anchors,
       count(*) FILTER (WHERE container = 'bodyContent') AS n_body
FROM a GROUP BY page
"""

NAMESPACE_LINK_CENSUS = _with(
    """, ns AS (SELECT ns_id, prefix FROM namespaces WHERE prefix <> '')
SELECT ns.ns_id, ns.prefix,
  (SELECT count(DISTINCT page) FROM anchors WHERE starts_with(page, ns.prefix || '~')) AS n_pages,
  (SELECT count(DISTINCT anchor_id) FROM decoded
    WHERE decoded IS NOT NULL AND starts_with(regexp_extract(decoded, '([^/]*)$', 1), ns.prefix || '~')) AS n_links
FROM ns"""
)

BUILD_ANCHOR_GRAPH = _with(
    """SELECT nodes.node_id, coalesce(list_sort(list(edges.dst) FILTER (WHERE edges.dst IS NOT NULL)), []) AS links
FROM nodes LEFT JOIN edges ON nodes.node_id = edges.src GROUP BY nodes.node_id"""
)

COUNT_NODES = _with(
    """SELECT count(*) AS n_nodes, coalesce(sum(out_degree), 0)::BIGINT AS n_edges,
       count(*) FILTER (WHERE out_degree = 0) AS n_dangling FROM degrees"""
)

OUT_DEGREES = _with("SELECT node_id, out_degree::INT AS out_degree, out_degree = 0 AS is_dangling FROM degrees")

IN_DEGREES = _with("SELECT node_id, in_degree FROM indegrees")

OUT_DEGREE_HISTOGRAM = _with("SELECT out_degree::INT AS out_degree, count(*) AS n_nodes FROM degrees GROUP BY 1")

DANGLING_PAGES = _with(
    """SELECT d.node_id, d.node_id IN (SELECT node_id FROM graph_pages) AS is_crawled, i.in_degree
FROM degrees d JOIN indegrees i USING (node_id) WHERE d.out_degree = 0"""
)

ORPHAN_PAGES = _with(
    """SELECT d.node_id, d.out_degree::INT AS out_degree FROM degrees d JOIN indegrees i USING (node_id)
WHERE i.in_degree = 0 AND d.node_id IN (SELECT node_id FROM graph_pages)"""
)

TOP_IN_LINKED_PAGES = _with(
    """SELECT node_id, in_degree, row_number() OVER (ORDER BY in_degree DESC, node_id DESC)::INT AS pos
FROM indegrees ORDER BY in_degree DESC, node_id DESC LIMIT 100"""
)

RECIPROCAL_LINKS = _with(
    "SELECT e.src AS a, e.dst AS b FROM edges e JOIN edges f ON e.src = f.dst AND e.dst = f.src WHERE e.src < e.dst"
)

INIT_RANKS = _with("SELECT node_id, 1.0 / (SELECT count(*) FROM nodes) AS rank FROM nodes")

RANK_CONTRIBUTIONS = _with(
    """SELECT e.src, e.dst, 1.0 / ((SELECT count(*) FROM nodes) * d.out_degree) AS mass
FROM edges e JOIN degrees d ON e.src = d.node_id"""
)

SUM_CONTRIBUTIONS = _with(
    """, c AS (SELECT e.dst, sum(1.0 / ((SELECT count(*) FROM nodes) * d.out_degree)) AS mass
           FROM edges e JOIN degrees d ON e.src = d.node_id GROUP BY e.dst)
SELECT nodes.node_id, coalesce(c.mass, 0.0) AS mass FROM nodes LEFT JOIN c ON nodes.node_id = c.dst"""
)

DANGLING_MASS = _with(
    """SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE out_degree = 0))::DOUBLE / count(*) END AS dangling_mass FROM degrees"""
)


def _rank_steps(iterations: int, alpha: float) -> str:
    """Unrolled rank steps r1..rN as materialised CTEs after the graph CTEs."""
    parts = [
        "n AS (SELECT count(*)::DOUBLE AS n FROM nodes)",
        "r0 AS MATERIALIZED (SELECT d.node_id, d.out_degree, 1.0 / n.n AS rank FROM degrees d, n)",
    ]
    for i in range(1, iterations + 1):
        p = f"r{i - 1}"
        parts.append(
            f"""r{i} AS MATERIALIZED (
    SELECT x.node_id, x.out_degree,
           {alpha!r} / n.n + {1.0 - alpha!r} * (dm.d / n.n + coalesce(m.m, 0.0)) AS rank
    FROM {p} x CROSS JOIN n
    CROSS JOIN (SELECT coalesce(sum(rank) FILTER (WHERE out_degree = 0), 0.0) AS d FROM {p}) dm
    LEFT JOIN (SELECT e.dst, sum(s.rank / s.out_degree) AS m FROM edges e JOIN {p} s ON e.src = s.node_id
               GROUP BY e.dst) m ON m.dst = x.node_id
)"""
        )
    return ",\n".join(parts)


PAGERANK_STEP = f"WITH {ANCHOR_GRAPH_CTES}, {_rank_steps(1, 0.15)}\nSELECT node_id, rank FROM r1"

PAGERANK = f"WITH {ANCHOR_GRAPH_CTES}, {_rank_steps(10, 0.15)}\nSELECT node_id, rank FROM r10"

TOP_K_RANKS = (
    f"WITH {ANCHOR_GRAPH_CTES}, {_rank_steps(10, 0.15)}\n"
    "SELECT node_id, rank, row_number() OVER (ORDER BY round(rank, 13) DESC, node_id DESC)::INT AS pos "
    "FROM r10 ORDER BY round(rank, 13) DESC, node_id DESC LIMIT 100"
)

REACHABLE_FROM_HUB = f"""WITH RECURSIVE {ANCHOR_GRAPH_CTES},
walk(node_id, h) AS (
    SELECT node_id, 0 FROM nodes WHERE node_id = 'Main_Portal_5e0b'
    UNION
    SELECT e.dst, w.h + 1 FROM walk w JOIN edges e ON e.src = w.node_id
    WHERE w.h < (SELECT count(*) FROM nodes)
)
SELECT node_id, min(h)::INT AS hops FROM walk GROUP BY node_id
"""
