import os

import pytest

from rivulet.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="rivulet-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck():
    """A DuckDB connection factory with the landed tables of one folder as views."""
    import duckdb

    def connect(base_dir):
        con = duckdb.connect()
        for name in ("data_messages", "triple_messages", "change_events", "sensor_lines", "text_lines"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
        return con

    return connect
