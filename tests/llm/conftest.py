import pytest
from tokenizers import Tokenizer

from shelfspark.llm.inputs import TOKENIZER, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_path(TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(tokenizer_path)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer
