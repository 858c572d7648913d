import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stationqc.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_file():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_file():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_file):
    """Return a reference encoder from full text to `tokenizers` token IDs, treating null as empty."""
    tokenizer = Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))
