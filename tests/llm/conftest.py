import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_do_not_need_the_package(monkeypatch):
    """Assert that pickled broadcast values do not reference the doorpulse package.

    Local workers can import the package, which would mask a broadcast that cluster executors cannot deserialise.
    """
    original_broadcast = SparkContext.broadcast

    def validate_and_broadcast(sc, value):
        assert isinstance(value, bytes) or b"doorpulse" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", validate_and_broadcast)
