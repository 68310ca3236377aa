import os
import random
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from datetime import date

import pytest
from pyspark.sql import SparkSession

from lapframe.session import build_session
from tests.odd_tables import odd_tables
from tests.support import SMALL_TASK_SETTINGS, session_settings, write_part


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the shared test tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    """Directory of the shared test tables at a scale factor large enough for model training."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, ties, duplicates and skewed keys, each in two part files."""
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables().items():
        for part in (0, 1):
            write_part(directory, name, rows[part::2], part)
    return str(directory)


@pytest.fixture(scope="session")
def many_teams_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of race entries for 2,100 teams.

    The first team appears only in the holdout set, and one compound is used by a single team.
    """
    rng, rows = random.Random(0), []
    for i in range(4_200):
        team = i % 2_100
        season = 2023 + (i % 2_100 == 0 or rng.random() < 0.2)
        grid = rng.randint(1, 20)
        key = {
            "season": season,
            "race_name": "Open",
            "event_date": date(season, 5, 1),
            "driver": f"D{i}",
        }
        categoricals = {
            "team": f"T{team:04}",
            "main_compound": "WET" if team == 7 else rng.choice(["HARD", "SOFT"]),
        }
        rows.append(
            key
            | categoricals
            | {
                "grid_position": grid,
                "finish_position": grid + team % 3 + rng.randint(0, 2),
            }
        )
    directory = tmp_path_factory.mktemp("many_teams")
    write_part(directory, "driver_races", rows)
    return str(directory)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def small_tasks(configure: Callable[[dict[str, object]], None]) -> None:
    """Apply ``SMALL_TASK_SETTINGS`` for the duration of a test."""
    configure(SMALL_TASK_SETTINGS)
