import hypothesis
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spendmart.llm.queries import BYTE_BPE_FILE
from spendmart.llm.tokenizer import resolve_tokenizer_path

hypothesis.settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_corpus(small_dir) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
