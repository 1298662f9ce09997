import os
import random

import pytest


@pytest.fixture(scope="session")
def data_dir():
    """The smallest folder of tables under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def prose():
    """A maker of invented sentences: prose(seed, words)."""

    def make(seed, n):
        r = random.Random(seed)
        return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))

    return make
