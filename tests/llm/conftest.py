import os

import pytest
from tokenizers import Tokenizer

from hourlake.llm import bpe


@pytest.fixture(scope="session")
def vocabulary(spark):
    return bpe.load_vocabulary(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )
