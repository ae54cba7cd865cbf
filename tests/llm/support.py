"""Synthetic texts and rows shared by the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ka lo mi né ru sa tö vi zu bra ste plo".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, num_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        separator = (
            ".\n"
            if position % 30 == 0 or position == num_words
            else ". " if position % 10 == 0 else " "
        )
        parts.append(
            (rng.choice(_FUNCTION_WORDS) if position % 3 == 1 else synthetic_word)
            + separator
        )
    return "".join(parts).strip()


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return the text with random word insertions, deletions or substitutions."""
    rng = random.Random(str(seed))
    words = text.split()
    for edit in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{seed}y{edit}"], [words[index], f"x{seed}y{edit}"]]
        )
    return " ".join(words)


LONG_TEXT = generate_text("long", 160_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "é\0\U0001f39f \u3000a"),
    (5, generate_text("repeated row", 60)),
    (5, generate_text("repeated row", 60)),
    (6, generate_text("one id", 60)),
    (6, generate_text("two texts", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-7, LONG_TEXT),
    (8, "z" * 150_000),
]


def documents(spark, rows: Iterable, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Build a multi-partition DataFrame with a special-character column name and ``extra_columns`` set to "mine"."""
    df = table(spark, "doc_id long, text string", rows).repartition(3)
    return df.withColumns(
        {"odd `name.x": F.lit(None).cast("int")}
        | dict.fromkeys(extra_columns, F.lit("mine"))
    )
