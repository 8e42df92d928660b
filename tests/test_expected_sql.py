"""Every query with expected-result SQL returns the same rows as DuckDB running
that SQL over the same tables, on clean and on odd data."""

import pytest

from canopy.plans import ensemble, expected_sql, heads, history, manifests, validation
from canopy.streaming import jobs as streaming
from compare import assert_same_rows

MODULES = (manifests, validation, history, ensemble, heads, streaming)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql.SQL))
def test_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(_job(name)(spark, data_dir), data_dir, expected_sql.SQL[name])
