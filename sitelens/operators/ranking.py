"""Percent ranks over a whole table without a window over all of its rows.

`percent_rank()` without partitions sends every row to one task.  Here rows are counted per
distinct value; values are dealt into ranges between approximate quantiles; a window within
each range adds up the smaller values, and one row per range tells how many rows lie in the
ranges before.  The ranks equal those of `percent_rank` exactly, ties included: rows with a
strictly smaller value / (rows - 1), and 1 for a single row.

All measures of a row are ranked in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_CUTS = ", ".join(f"{i / 100}D" for i in range(1, 100))

#: Common table expressions from `keyed` (row, keys ARRAY<DOUBLE>) to `ranked` (row, ranks MAP<INT, DOUBLE>), by place in `keys`.
PERCENT_RANKS_SQL = f"""
  stacked AS (SELECT row, measure, key FROM keyed LATERAL VIEW posexplode(keys) AS measure, key),
  counted AS (SELECT measure, key, count(*) AS rows FROM stacked GROUP BY measure, key),
  cut AS (SELECT measure, approx_percentile(key, array({_CUTS}), 1000) AS cuts, sum(rows) AS total FROM counted GROUP BY measure),
  ranged AS (SELECT measure, key, rows, total, size(filter(cuts, c -> c < key)) AS part FROM counted JOIN cut USING (measure)),
  parts AS (SELECT measure, part, sum(sum(rows)) OVER (PARTITION BY measure ORDER BY part) - sum(rows) AS earlier
            FROM ranged GROUP BY measure, part),
  ranks AS (SELECT measure, key,
                   CASE WHEN total > 1
                        THEN (earlier + sum(rows) OVER (PARTITION BY measure, part ORDER BY key) - rows) / (total - 1)
                        ELSE 1D END AS rank
            FROM ranged JOIN parts USING (measure, part)),
  ranked AS (SELECT row, map_from_entries(collect_list(struct(measure, rank))) AS ranks
             FROM stacked JOIN ranks USING (measure, key) GROUP BY row)
"""


def percent_ranks(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Add to the distinct rows of `rows` one column per measure: the percent rank of a numeric SQL expression.

    Small values rank first; negate a measure to turn that round.  Measures must not be null.
    """
    keys = ", ".join(f"CAST({expression} AS DOUBLE)" for expression in measures.values())
    out = ", ".join(f"ranks[{i}] AS {name}" for i, name in enumerate(measures))
    query = f"WITH keyed AS (SELECT struct(*) AS row, array({keys}) AS keys FROM {{rows}}), {PERCENT_RANKS_SQL} SELECT row.*, {out} FROM ranked"
    return rows.sparkSession.sql(query, rows=rows)
