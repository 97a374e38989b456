from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallychain.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> Path:
    """Return the directory containing 1,000 sample documents and their labels."""
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the reference tokenizer whose output our implementation must match."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
