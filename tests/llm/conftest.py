import os

import pytest
from tokenizers import Tokenizer

from assayline.llm.vocabulary import DEFAULT_FILE, Vocabulary
from assayline.sources.tables import read_table


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="session")
def corpus(spark, medium_tables):
    return read_table(spark, medium_tables, "documents")


@pytest.fixture(scope="session")
def labels(spark, medium_tables):
    return read_table(spark, medium_tables, "labels")
