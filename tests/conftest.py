import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetpulse.session import build_session, overridden
from tests.damage import write_corrupted_fleet
from tests.support import TABLES, append_to_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, spark):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample fleets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleets(data_root, tmp_path_factory) -> dict[str, str]:
    """Return source directories by name: two sample fleets and a corrupted copy of the larger."""
    fleet_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("tiny", "sample", "damaged")
    }
    _copy_with_gateway(data_root / "sf0.001", fleet_dirs["tiny"])
    _copy_with_gateway(data_root / "sf0.01", fleet_dirs["sample"])
    write_corrupted_fleet(fleet_dirs["sample"], fleet_dirs["damaged"])
    return {name: str(path) for name, path in fleet_dirs.items()}


def _copy_with_gateway(source_dir: Path, target_dir: Path) -> None:
    """Copy a sample fleet and add a synthetic gateway report, which the samples lack."""
    for name in set(TABLES) - {"gateway"}:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    partners = pq.read_table(source_dir / "partners.parquet")[
        "partner_name"
    ].to_pylist()
    days = [
        (date(2023, 11, 2), 1, "up"),
        (date(2023, 11, 3), None, "down"),
        (None, 2, None),
    ]
    rows = [
        (name, day, due, 7, 0, state, "today")
        for name in partners
        for day, due, state in days
    ]
    append_to_table(target_dir, "gateway", rows)


@pytest.fixture(params=["sample", "damaged"])
def fleet_dir(request, fleets) -> str:
    return fleets[request.param]
