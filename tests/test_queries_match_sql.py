"""Check that every query with a SQL equivalent matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapframe.plans import (
    features,
    features_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    laps,
    laps_sql,
    scoring,
    scoring_sql,
    season_files,
    season_files_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests.odd_tables import odd_tables
from tests.support import (
    SMALL_TASK_SETTINGS,
    assert_matches_sql,
    session_settings,
    write_part,
)

SQL_MODULES = {
    features: features_sql,
    feeds: feeds_sql,
    history: history_sql,
    laps: laps_sql,
    scoring: scoring_sql,
    season_files: season_files_sql,
    streams: streams_sql,
    updates: updates_sql,
}

QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    """Create a dataset with a saved network, header-only season files and otherwise empty tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name, rows in odd_tables().items():
        write_part(
            output_dir,
            name,
            [
                row
                for row in rows
                if name.startswith("network_") or row.get("line_no") == 1
            ],
        )
    return str(output_dir)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, since a single query leaves cores idle."""
    input_dir = request.getfixturevalue(request.param)
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def compare(query, sql):
        assert_matches_sql(query(spark, input_dir), sql, input_dir)

    with session_settings(
        spark, SMALL_TASK_SETTINGS if request.param == "odd_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, *QUERY_SQL_PAIRS[name])
            for name in dict.fromkeys(query_names)
        }


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
