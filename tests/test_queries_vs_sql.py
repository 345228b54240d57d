"""Each query with equivalent SQL gives the same rows in Spark and in DuckDB on the sample tables."""

import math

import duckdb
import pytest

from tessera import catalog
from tessera.functions import text
from tessera.operators import chunks, jobs

TABLES = ["job_specs", "prompt_templates", "source_rows", "chunk_log", "saved_cells", "raw_generations"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


QUANTILE_SQL = """
WITH cells AS (
  SELECT dataset, config, split, 'problem' AS column_name, length(problem) AS n FROM source_rows WHERE problem IS NOT NULL
  UNION ALL SELECT dataset, config, split, 'solution', length(solution) FROM source_rows WHERE solution IS NOT NULL
  UNION ALL SELECT dataset, config, split, 'hint', length(hint) FROM source_rows WHERE hint IS NOT NULL)
SELECT dataset, config, split, column_name, list(n ORDER BY n) AS lengths, count(DISTINCT n) AS d FROM cells GROUP BY ALL
"""

DISTINCT_SQL = """
WITH cells AS (
  SELECT dataset, config, split, 'problem' AS column_name, problem AS c FROM source_rows
  UNION ALL SELECT dataset, config, split, 'solution', solution FROM source_rows
  UNION ALL SELECT dataset, config, split, 'hint', hint FROM source_rows)
SELECT dataset, config, split, column_name, count(c) AS n, count(DISTINCT c) AS d FROM cells WHERE c IS NOT NULL GROUP BY ALL
"""


def test_quantiles_within_rank_error(spark, folder, duck):
    exact = {tuple(r[:4]): r[4] for r in duck.execute(QUANTILE_SQL).fetchall()}
    got = catalog.approx_prompt_length_quantiles(spark, folder).collect()
    assert {tuple(r[:4]) for r in got} == set(exact)
    for r in got:
        lengths = exact[tuple(r[:4])]
        n = len(lengths)
        assert r.n_cells == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks, (q, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (q, v, n)


def test_distinct_within_five_percent(spark, folder, duck):
    exact = {tuple(r[:4]): (r[4], r[5]) for r in duck.execute(DISTINCT_SQL).fetchall()}
    got = catalog.approx_distinct_cells(spark, folder).collect()
    assert {tuple(r[:4]) for r in got} == set(exact)
    for r in got:
        n, d = exact[tuple(r[:4])]
        assert r.n_cells == n
        assert abs(r.n_distinct - d) <= 0.05 * d
