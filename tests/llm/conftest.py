import pytest

from moodtape import workspace


@pytest.fixture
def stored_steps(monkeypatch) -> list:
    """Capture the intermediate DataFrames written during a test, with their original plans."""
    captured_dfs, original_store = [], workspace.store

    def spy_store(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "store", spy_store)
    return captured_dfs
