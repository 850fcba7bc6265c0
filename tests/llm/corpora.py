"""Small test corpora. All texts are synthetic, including the toxic and corrupted examples."""

import re
import string
from random import Random

from tests.awkward_tables import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing".split(),
    "de": "ch sch ei ung keit ver ü ö tz be".split(),
    "fr": "eau oi é è ou ment que ç ier ai".split(),
}
STOP_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "nicht"],
    "fr": ["le", "et", "dans"],
}

LONG_TEXT = " ".join(f"w{i}" for i in range(60_000))

# Covers nulls in every column, texts without words, special characters, a long text, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "a"),
    (902, " \t\r\n\x0b\x0c", "en", "a"),
    (903, "12 + 34 = 46!", None, "a"),
    (904, "İstanbul K STRAẞE É é x\x85y \x00 \x1c 😀 日本語 <|endoftext|>", "de", None),
    (905, LONG_TEXT, None, "a"),
    (None, "a text without an id", "en", "a"),
    (906, "the same row twice", "en", "a"),
    (906, "the same row twice", "en", "a"),
    (906, "another text under the same id", "en", "a"),
    (-(2**63), "The Same ROW twice", "en", "b"),
]

# Names that collide with the operators' own columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score Kept rule host path key ids decoded row locator digest node component id size length offset piece "
    "label labels matches n_words n_tokens tokenizer rejected group columns _metadata a.b"
).split()


def prose(rng: Random, words: int, lang: str = "en") -> str:
    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        return rng.choice(STOP_WORDS[lang]) if rng.random() < 0.3 else synthetic_word

    return " ".join(generate_word() for _ in range(words))


def documents(spark, rows):
    """Create a documents DataFrame from row tuples or plain texts, adding the `CONFLICTING_COLUMN_NAMES` columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "a")
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
