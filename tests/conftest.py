import tempfile

import pytest

from rivulet.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="rivulet-tests", partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="rivulet-tests-"))
    yield session
    session.stop()
