import pytest

from gustline.llm.bpe import read_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()
