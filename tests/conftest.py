import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))
os.environ.setdefault("TZ", "UTC")

TABLES = ["archived_frames", "detections", "plate_cells", "verdict_cache", "uploads", "landing_bags",
          "capture_files", "cache_markers", "box_label_files", "shape_files", "character_detections"]


def data_dir(name: str) -> str:
    """A folder of the service's tables: sf0.001, sf0.01, sf0.1 or odd."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from framesift.session import build_session
    ckpt = tmp_path_factory.mktemp("ckpt")
    session = build_session("local[4]", "framesift-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": str(ckpt)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_views():
    """DuckDB connections with the tables of a folder registered as views, cached per folder."""
    import duckdb
    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(folder, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[folder] = con
        return cons[folder]
    return get
