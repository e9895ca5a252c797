"""Every query with reference SQL returns the same rows as that SQL in DuckDB.

Run on the small scale factor and on the odd tables (nulls, repeated rows and
repeated keys).  Run-time columns are left out of the comparison.
"""

import pytest

from saleslake import queries as Q
from saleslake.operators import reference_sql, reference_sql_names
from saleslake.testing import compare, duckdb_connection

# Streaming queries run over a landing folder of files and are checked by the
# streaming tests; every other query with reference SQL is a batch query here.
NAMES = [n for n in reference_sql_names() if hasattr(Q, n)]


@pytest.fixture(scope="module")
def cons(sf_small, odd_dir):
    return {"small": (sf_small, duckdb_connection(sf_small)), "odd": (odd_dir, duckdb_connection(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, cons, name, which):
    data_dir, con = cons[which]
    problems = compare(getattr(Q, name)(spark, data_dir), con, reference_sql(name))
    assert not problems, problems
