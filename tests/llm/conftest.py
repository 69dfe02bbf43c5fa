import pytest

from minutebars.llm import postings
from minutebars.llm.frames import MAX_BROADCAST_BYTES_SETTING


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-input code paths by disabling broadcasts and shrinking buffers and shards."""
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(postings, "_BUFFER_POSTINGS", 200)
    monkeypatch.setattr(postings, "_SHARD_POSTINGS", 500)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
