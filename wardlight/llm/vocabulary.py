"""Load the vocabularies of public byte-level tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def default_path(file_name: str) -> str:
    """Return the path to a vocabulary file under ``$TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass the path of {file_name}, or name its folder in {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. The file is only needed on the driver."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot spell every text"
        )
    return ranks
