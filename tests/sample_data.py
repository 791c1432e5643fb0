"""Where the sample tables lie."""

import os


def data_dir(name: str) -> str:
    """A sample folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
