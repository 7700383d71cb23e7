import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from table_checks import data_dir  # importable because pytest puts this folder on the path


@pytest.fixture(scope="session")
def spark():
    from clipframe.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="clipframe-tests")
    yield s


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def folder(request):
    return data_dir(request.param)
