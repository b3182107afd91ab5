"""Building blocks for the DuckDB SQL that states what each job returns.

The jobs' modules keep, beside each job, a SQL constant that computes the same
result over the same tables in DuckDB; the tests run both and compare. The
statements are deliberately naive (recursive reachability, unrolled rounds):
they are a second, independent formulation, not a fast one.
"""

from __future__ import annotations

TAB = "chr(9)"

# A raw line cleaned as the readers do: one final CR dropped, then trailing TABs.
CLEAN_LINE = "rtrim(regexp_replace(line, '\\r$', ''), chr(9))"

EDGE_LINES_PARSED_SQL = f"""
SELECT nullif(f[1], '') AS src, nullif(f[2], '') AS dst
FROM (SELECT string_split({CLEAN_LINE}, chr(9)) AS f FROM edge_lines)
WHERE nullif(f[1], '') IS NOT NULL OR nullif(f[2], '') IS NOT NULL
"""

SAVED_LABELS_SQL = f"""
SELECT DISTINCT f[1] AS component, f[2] AS node
FROM (SELECT string_split({CLEAN_LINE}, chr(9)) AS f FROM label_lines)
WHERE nullif(f[1], '') IS NOT NULL AND nullif(f[2], '') IS NOT NULL
"""

LINK_EDGES_SQL = "SELECT src, dst FROM links WHERE src IS NOT NULL OR dst IS NOT NULL"


def components_sql(edge_sql: str) -> str:
    """``(component, node)``: smallest reachable id per vertex, by reachability."""
    return f"""
WITH RECURSIVE e AS ({edge_sql}),
v AS (SELECT src AS node FROM e WHERE src IS NOT NULL UNION SELECT dst FROM e WHERE dst IS NOT NULL),
sym AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
reach(node, seed) AS (
    SELECT node, node FROM v
    UNION
    SELECT sym.b, reach.seed FROM reach JOIN sym ON sym.a = reach.node WHERE reach.seed < sym.b
)
SELECT min(seed) AS component, node FROM reach GROUP BY node
"""


def grouped_components_sql(edge_sql: str, group: str) -> str:
    """As :func:`components_sql` within each value of ``group``."""
    return f"""
WITH RECURSIVE e AS ({edge_sql}),
v AS (SELECT {group} AS g, src AS node FROM e WHERE src IS NOT NULL
      UNION SELECT {group}, dst FROM e WHERE dst IS NOT NULL),
sym AS (SELECT {group} AS g, src AS a, dst AS b FROM e WHERE src <> dst
        UNION SELECT {group}, dst, src FROM e WHERE src <> dst),
reach(g, node, seed) AS (
    SELECT g, node, node FROM v
    UNION
    SELECT reach.g, sym.b, reach.seed FROM reach JOIN sym ON sym.g = reach.g AND sym.a = reach.node
    WHERE reach.seed < sym.b
)
SELECT g AS {group}, min(seed) AS component, node FROM reach GROUP BY g, node
"""


def distances_sql(edge_sql: str) -> str:
    """``(node, component, distance)``: breadth-first distance from each component's minimum."""
    return f"""
WITH RECURSIVE e AS ({edge_sql}),
cc AS ({components_sql(edge_sql)}),
sym AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
bfs(node, component, distance) USING KEY (node) AS (
    SELECT node, component, 0 FROM cc WHERE node = component
    UNION
    SELECT sym.b, min(bfs.component), min(bfs.distance) + 1
    FROM bfs JOIN sym ON sym.a = bfs.node
    LEFT JOIN recurring.bfs AS seen ON seen.node = sym.b
    WHERE seen.node IS NULL
    GROUP BY sym.b
)
SELECT node, component, CAST(distance AS BIGINT) AS distance FROM bfs
"""


def one_hop_rounds_ctes(edge_sql: str, rounds: int, labels_sql: str | None = None) -> str:
    """CTEs ``l0 .. l<rounds>`` (labels per round) and ``n1 .. n<rounds>`` (crossing rows).

    Round r moves each label of round r-1 to the smallest label across any
    edge touching one of its vertices, one hop only.
    """
    seed = labels_sql or (
        "SELECT node AS component, node FROM (SELECT src AS node FROM e WHERE src IS NOT NULL "
        "UNION SELECT dst FROM e WHERE dst IS NOT NULL)"
    )
    parts = [f"e AS ({edge_sql})", f"l0 AS ({seed})"]
    for r in range(1, rounds + 1):
        p = f"l{r - 1}"
        parts.append(
            f"x{r} AS (SELECT ls.component AS sc, ld.component AS dc FROM e "
            f"JOIN {p} ls ON ls.node = e.src JOIN {p} ld ON ld.node = e.dst WHERE ls.component <> ld.component)"
        )
        parts.append(f"n{r} AS (SELECT {r}::BIGINT AS round, count(*)::BIGINT AS n_crossing FROM x{r})")
        parts.append(
            f"m{r} AS (SELECT greatest(sc, dc) AS component, min(least(sc, dc)) AS target FROM x{r} GROUP BY 1)"
        )
        parts.append(
            f"l{r} AS (SELECT coalesce(m{r}.target, {p}.component) AS component, {p}.node "
            f"FROM {p} LEFT JOIN m{r} ON m{r}.component = {p}.component)"
        )
    return "WITH " + ",\n".join(parts)
