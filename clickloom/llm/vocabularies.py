"""Load tokenizer vocabulary files."""

import os
from pathlib import Path


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver and serialized with the tasks, so executors do not need a local copy.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
