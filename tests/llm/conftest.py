import pytest

from rayfold.llm import frames


@pytest.fixture
def nothing_is_small(cluster_like: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the query plans used for tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run the test with both the broadcast and non-broadcast plans."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
