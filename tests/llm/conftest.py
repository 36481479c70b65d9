import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import vocabulary_path


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the reference Hugging Face tokenizer with the same vocabulary as the automaton."""
    return Tokenizer.from_file(vocabulary_path())
