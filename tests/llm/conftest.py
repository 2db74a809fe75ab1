from collections.abc import Iterator

import pytest

from millpond.llm.staging import Staging


@pytest.fixture
def staging(spark) -> Iterator[Staging]:
    with Staging(spark) as staging_area:
        yield staging_area
