from __future__ import annotations

import pytest

from fieldtally import build_session
from tests.messy_inputs import generate_messy_tables
from tests.support import sample_folder, write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Limit JIT compilation, which takes longer than execution on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a folder of small input tables with many edge-case rows."""
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a folder of realistic sample input tables."""
    return sample_folder("sf0.01")
