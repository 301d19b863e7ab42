import os
import tempfile

import duckdb
import pytest

from parcelstar.session import session
from parcelstar.sources.schemas import SOURCE_TABLES


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="parcelstar-tests-")
    s = session("local[4]", app_name="parcelstar-tests", shuffle_partitions=4,
                extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    s.sparkContext.setCheckpointDir(work)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str):
    con = duckdb.connect()
    for t in [*SOURCE_TABLES, "incident_updates"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm_rows(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            vals.append(v)
        out.append(repr(tuple(vals)))
    return sorted(out)
