"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "It's 12,345 o'clock; they'RE ''ll 'r 've   here.\n\n  Next\x0bline\x1cand more  ",
    "<|endoftext|>a<|startoftext|> x!<|endoftext|>! <|ENDOFTEXT|> <|endof",
    "école ́x Ạ̊ngström İstanbul ΣΟΦΟΣ Å 한",
    "汉字没有空格，也没有问题。かな 😀👍🏽 ½² नमस्ते\x00end",
    "a" * 700 + "!" * 300,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "th an er on re in ed nd ha at en es"
) -> str:
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    stop_words = ["the", "of", "and", "to", "is", "a"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` in up to three partitions.

    ``extra_columns`` adds string columns with the given names, for testing column name collisions.
    """
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame(
        [(*row, *["x"] * len(extra_columns)) for row in rows], schema
    ).coalesce(3)
