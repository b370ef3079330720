import tempfile

import pytest
from folders import data_root

from playlytics.session import build_session


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.playlytics.output.dir": f"{out}/tables",
            "spark.checkpoint.dir": f"{out}/checkpoints",
            "spark.sql.warehouse.dir": f"{out}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
