"""Check that the encoder's fast paths produce the same token ids as the tokenizer. The random texts are synthetic."""

import random
import string

import pyarrow as pa
from tokenizers import Tokenizer

from loadbay.llm.queries import WORD_TOKENIZER
from loadbay.llm.tables import resolve_tokenizer_path
from loadbay.llm.token_files import _Encoder
from tests.build import read_rows


def test_uncased_per_word_encoding_matches_tokenizer(sample_dir):
    rng = random.Random(0)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    fragments = [
        *string.printable,
        *" .,!" * 8,
        *["Word", "the"] * 9,
        "'S",
        "é",
        "\u0301",
        "İ",
        "\xa0",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(8000)
    ]
    sample_texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    tokenizer = Tokenizer.from_file(path)
    encoder = _Encoder(Tokenizer.from_file(path), 1, by_word=True, uncased=True)
    for texts in ([None, " "], random_texts, sample_texts, ["Word, word"], [""]):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert lengths.tolist() == list(map(len, expected))
        assert ids.tolist() == [
            token_id for token_ids in expected for token_id in token_ids
        ]
