"""Test corpus helpers. All texts, including the corrupted ones, are synthetic."""

import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi nu pe ra so ti vu ze ba do fi gu ön é".split()


def generate_prose(seed, num_words, syllables=SYLLABLES):
    """Generate deterministic text of random pseudo-words, split into sentences and lines."""
    rng = random.Random(seed)
    pseudo_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return (
        "".join(word + rng.choice(separators) for word in pseudo_words).strip(" ,.\n")
        + "."
    )


@cache
def very_long_text():
    """Return about 3 MB of generated text."""
    return generate_prose("very long", 480_000)


def replace_random_words(text, count, seed=0):
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows, duplicate ids and unusual characters."""
    passage = generate_prose("passage", 70)
    return [
        (1, generate_prose(1, 120)),
        (2, None),
        (3, ""),
        (4, " \t\n\r\x0b\x0c "),
        (5, generate_prose(5, 80)),
        (5, generate_prose(5, 80)),
        (6, generate_prose(6, 90)),
        (6, generate_prose("other", 60)),
        (None, generate_prose("nameless", 75)),
        (None, None),
        (7, generate_prose(7, 20_000)),
        (8, f"{generate_prose(8, 60)} {passage} {generate_prose(-8, 30)}"),
        (9, f"ß{passage}é\n{generate_prose(9, 60)}"),
        (10, "a" * 3000),
        (11, "word " * 400),
        (
            12,
            "日本語のテキスト。 emoji 🙂🙃 no break \x00 nul \x1c\x85 it's  <|endoftext|> ΟΔΟΣ é\r\n\n",
        ),
        (13, "12 345 !!!"),
        (-14, "one"),
        (2**62, replace_random_words(generate_prose(1, 120), 1)),
    ]


def sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row_multiset(df, *columns):
    """Collect the given columns of ``df`` as a multiset of tuples."""
    return Counter(
        tuple(row[name] for name in columns)
        for row in df.select(*columns).toArrow().to_pylist()
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the columns the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        expected = connection.sql(sql)
        assert row_multiset(df, *expected.columns) == Counter(expected.fetchall())
