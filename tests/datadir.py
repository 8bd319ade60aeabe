"""Where the test tables live: the folder named by TEST_DATA_DIR."""

import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; set by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
