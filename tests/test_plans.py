"""Check every named query with an exact result against its reference SQL on sample, edge-case and empty data."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from matinee import plans
from tests.awkward_site import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql
from tests.overlap import submit_selected_cases


def _build_exact_query_cases() -> list:
    cases = []
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            statements = vars(import_module(f"{module.name}_sql"))
            for name, query in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    query.__module__ == module.name
                    and name.upper() in statements
                    and name[0] != "_"
                ):
                    cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, tmp_path_factory):
    dataset_dirs = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"),
            dict.fromkeys(generate_edge_case_tables(), []),
        ),
    }

    def compare_with_sql(query, sql, site):
        result_df = query(spark, dataset_dirs[site])
        return assert_matches_sql(result_df, sql, dataset_dirs[site])

    yield from submit_selected_cases(request, compare_with_sql)


@pytest.mark.parametrize("site", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), _build_exact_query_cases())
def test_query_matches_reference_sql(request, comparisons, query, sql, site):
    row_count = comparisons[request.node.name].result()
    assert row_count > 0 or site != "awkward"
