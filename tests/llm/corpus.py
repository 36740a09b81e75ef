"""Small test corpora. All texts, including any personal data and keys in them, are synthetic."""

import random

import pyarrow.parquet as pq

from starcast.sources.tables import create_local_dataframe


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "ONE",
            "École ÉCOLE İstanbul ΟΔΟΣ straße",
            "école école i̇stanbul οδος straße",
            "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}wide\x1c\x85 nul\x00byte 😀😀 漢字 e\N{COMBINING ACUTE ACCENT}",
            "a b c d e\r\na b c d e\r\n\n \na b c d e\n \n# $ <b> 100% *|&",
            "it's  <|endoftext|>  we'll <|ENDOFTEXT|>\n\n<|startoftext|>x 12345 ...  ",
            "same " * 40,
            "z" * 20_000,
            generate_text("long", 60_000),
        ]
    )
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "words row kept node hash score shard slot key rank length offset n_tokens found verdict _key_hash".split()


def documents(spark, rows):
    """Build a documents DataFrame from an ID-to-text dict or from (doc_id, text) pairs."""
    return create_local_dataframe(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS {column}" for column in CONFLICTING_COLUMNS)
    )


def read_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))
