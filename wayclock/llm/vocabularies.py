"""Locate public tokenizer files. They are read on the driver and shipped to the executors."""

import os
from pathlib import Path


def get_vocabulary_path(name: str, vocabulary_dir: str | None = None) -> Path:
    """Return the path of a file in ``vocabulary_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(vocabulary_dir or os.environ["TOKENIZER_DIR"], name)
