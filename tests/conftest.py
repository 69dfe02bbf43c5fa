import os
from pathlib import Path

import pytest

from minutebars.operators.skew import MAX_GROUP_ROWS_SETTING
from minutebars.session import build_session
from tests.markets import MessyMarket, write_market
from tests.support import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST gap at midnight on 2015-10-18, which must not affect any result.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _generated_market_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_market() -> str:
    return _generated_market_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_market() -> str:
    return _generated_market_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_market(tmp_path_factory) -> str:
    return MessyMarket(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def max_group_rows(spark):
    """Yield a setter for the row count above which a group is too large for a single task."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture(scope="session")
def nine_bars(spark):
    """Return nine hand-checkable bars covering a gap, a month boundary, a zero price and a tie."""
    return make_df(
        spark,
        [
            ("1", "AAA", "20150630", "09:16:00", 10, 11, 9, 10, 100),
            ("2", "AAA", "20150630", "09:17:00", 10, 13, 10, 12, 300),
            ("3", "AAA", "20150630", "09:30:00", 12, 12, 7, 8, 200),
            ("4", "AAA", "20150701", "09:16:00", 14, 15, 13, 14, 100),
            ("5", "AAA", "20150701", "09:17:00", 14, 18, 14, 16, 300),
            ("6", "BBB", "20150701", "09:16:00", 100, 101, 99, 100, 10),
            ("7", "BBB", "20150702", "09:16:00", 92, 93, 90, 90, 30),
            ("8", "ZZZ", "20150630", "09:16:00", 0, 0, 0, 0, 0),
            ("9", "ZZZ", "20150702", "09:16:00", 5, 6, 5, 5, 50),
        ],
    )


@pytest.fixture
def raw_folder(tmp_path, nine_bars) -> Path:
    """Write ``nine_bars`` to two CSV files and return their directory."""
    lines = [",".join(map(str, row)) + "\n" for row in nine_bars.collect()]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "one.csv").write_text("".join(lines[:5]))
    (raw_dir / "two.csv").write_text("".join(lines[5:]) + "\n")
    return raw_dir
