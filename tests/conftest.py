import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from costlane.session import build_session
    session = build_session("costlane-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="costlane-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dirs():
    root = data_root()
    return {"sf0.001": f"{root}/sf0.001", "sf0.01": f"{root}/sf0.01", "sf0.1": f"{root}/sf0.1"}


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files a test writes (made up per test)."""
    return tempfile.mkdtemp(prefix="costlane-test-")
