import duckdb
import pytest
import tokenizers

from cinderwatch.llm.queries import TOKENIZER_FILE
from cinderwatch.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from cinderwatch.operators.rows import BROADCAST_KEYS_SETTING


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes unchunked text directly with the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER_FILE)
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def as_if_large(spark, split_hot_keys, no_broadcasts):
    """Force the large-input code paths: salt hot keys and disable broadcast joins."""
    spark.conf.set(BROADCAST_KEYS_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_KEYS_SETTING)


@pytest.fixture
def run_sql():
    def run(statement, **tables):
        with duckdb.connect() as connection:
            for name, df in tables.items():
                connection.register(name, df.toArrow())
            return connection.sql(statement).fetchall()

    return run
