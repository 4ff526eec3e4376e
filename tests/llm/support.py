"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import functions as F

from shelfrank.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = """_group _piece all bucket component_id count dropped_id end family findings fold grams group host id ids
    item_id key kind label length licenses masked node offset owner path payload position root row rule score
    sentence_ids sequence_id shingle size spans start terms verdict""".split()


def documents(spark, texts):
    """Create a documents DataFrame from a list of texts or (doc_id, text) pairs."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    records = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return create_local_dataframe(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_clashing_columns(table):
    return table.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def random_text(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic lowercase words with a skewed frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "q" + "".join(chr(ord("a") + int(digit)) for digit in str(rank))
        for rank in ranks
    )
