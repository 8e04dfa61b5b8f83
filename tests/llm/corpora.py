"""Small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support.plain import frame

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ra", "te", "vo", "si", "pe", "du"],
    "bb": ["sch", "ung", "über", "ach", "ein", "zu", "keit", "pf", "ö", "tz"],
    "cc": ["же", "да", "ны", "ко", "ли", "ту", "ря", "бы", "во", "ми"],
}
# Texts that are null, empty, blank, without letters, or contain unusual whitespace or characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 34 %% <>",
    "x",
    "\x00 nul\x00byte \x1c\x1f",
    "non\u00a0breaking\u2028line\u0085next\u3000wide",
    "İSTANBUL ΟΔΟΣ. Straße, E\u0301 \u0301e J\u030c ǰ",
    "🙂 日本語のテキスト。",
    "It's DON'T we'll, 'tis a'. x,'s <|endoftext|> a<|endoftext|>. <|ENDOFTEXT|> end.<",
]


def words(n_words, seed, language="aa"):
    """Generate random words, varied enough that longer n-grams do not repeat by chance."""
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed, language="aa"):
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(n_words, seed, language))


def edited(text, n_edits, seed):
    """Apply ``n_edits`` random word insertions, deletions or substitutions to ``text``."""
    rng, tokens = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(len(tokens))
        edit_type = rng.randrange(3)
        tokens[position : position + (edit_type > 0)] = [f"new{seed}x{edit_index}"] * (
            edit_type < 2
        )
    return " ".join(tokens)


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    duplicate_text = generate_text(60, "twice")
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, generate_text(30_000, "long")),
        (9101, duplicate_text),
        (9101, duplicate_text),
        (9102, generate_text(40, "one")),
        (9102, generate_text(40, "other")),
        (-(2**62), generate_text(40, "other")),
        (None, duplicate_text),
        (None, generate_text(50, "nameless")),
        (None, None),
    ]


def documents(spark, rows, *extra_columns):
    """Build a ``doc_id``/``text`` DataFrame, with string ``extra_columns`` for collision tests."""
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return frame(spark, [(*row, *extra_columns) for row in rows], schema)


def sorted_rows(rows):
    """Return rows as tuples in a null-safe sort order, for comparing results."""
    return sorted(map(tuple, rows), key=repr)


def data_folder(name="sf0.01"):
    """Return the path of the named dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def table_column(table_name, column):
    """Read a column from the default dataset as a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_folder()}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def reference_encoder(name, eos_id):
    """Return a function that tokenizes a whole text in one call and appends ``eos_id``."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
