import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_folder(table_folders):
    return table_folders["sf0.01"]
