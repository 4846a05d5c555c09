"""Path resolution for the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``. It need not exist on executors."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
