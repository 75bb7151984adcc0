import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spendmart.operators.ordered import HOT_GROUP_MIN_ROWS_CONF
from spendmart.session import create_session
from spendmart.sources.tables import Sources
from spendmart.storage.files import Folder
from spendmart.warehouse.build import build_temporary_warehouse
from spendmart.warehouse.store import Warehouse
from tests.odd_rows import make_edge_case_tables
from tests.small_shop import make_shop_tables
from tests.support import write_or_crash, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Low enough for frequent keys in small tables to trigger skew handling.
        HOT_GROUP_MIN_ROWS_CONF: "20",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample data in three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def odd_sources(spark, odd_dir) -> Sources:
    return Sources(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_warehouse(odd_sources) -> Warehouse:
    """Build a warehouse from edge-case data. It is shared by all tests, so don't modify its star schema tables."""
    return build_temporary_warehouse(odd_sources)


@pytest.fixture(scope="session")
def make_sources(spark, tmp_path_factory):
    """Return a factory that builds sources from row dicts, keyed by table name without the ``src_`` prefix."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture(scope="session")
def small_shop(make_sources):
    """Return a factory that builds sources from :func:`tests.small_shop.make_shop_tables`."""
    return lambda *args, **kwargs: make_sources(**make_shop_tables(*args, **kwargs))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session", autouse=True)
def crashable_commits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_new", write_or_crash)
        yield


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory):
    """Run a module's tests concurrently, since jobs on tiny tables leave most cores idle. Each test awaits its future.

    Use only for tests that don't change the session config. Property-based tests still run sequentially.
    """

    def resolve_argument(test: pytest.Function, name: str):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "warehouse":
            return Warehouse(spark, tmp_path_factory.mktemp(name))
        return (
            tmp_path_factory.mktemp(name)
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(max_workers=6)
    for test in request.session.items:
        if test.module is request.module and not hasattr(test.function, "hypothesis"):
            kwargs = {
                name: resolve_argument(test, name)
                for name in inspect.signature(test.function).parameters
            }
            test.runtest = pool.submit(test.function, **kwargs).result
    yield
    pool.shutdown(cancel_futures=True)
