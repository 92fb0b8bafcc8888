from __future__ import annotations

from functools import partial

import pytest

from courtledger import Warehouse, schemas
from courtledger.operators import dimensions
from tests.league import TEAMS, LandingFolder
from tests.support import frame, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture(scope="session")
def team_info(spark):
    return dimensions.team_info(frame(spark, schemas.LEAGUE_TEAMS, TEAMS))


@pytest.fixture(scope="session")
def box_scores(spark):
    """Return a factory that builds a box_scores DataFrame from a list of rows."""
    return partial(frame, spark, schemas.BOX_SCORES)
