"""Where the tests find their tables."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """The folder of tables of one size."""
    return os.path.join(DATA_DIR, scale)
