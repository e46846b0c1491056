"""Test the word-caching encoder against the tokenizer's encoding of each full text."""

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillmark.llm import tokens
from tillmark.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary

WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(sys.maxunicode) if chr(codepoint).isspace()
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *[" "] * 25,
    "\n\n",
    *"the Straße é à 語 🛒 \0 12 ² 's ' 'll . !?".split(),
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_random_text(file, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    vocabulary = Vocabulary.load(7, os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoder = Encoder(vocabulary)
    rng = random.Random(0)
    for _ in range(200):
        texts = [
            "".join(rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>"], k=rng.randrange(9)))
            for _ in range(20)
        ]
        actual = [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            for ids in encoder.encode(pa.array(texts)[1:]).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts[1:]
        ]


def test_empty_text_encodes_to_eos_token_only():
    assert (
        Encoder(Vocabulary.load(2)).encode(pa.array(["", ""])).to_pylist()
        == [b"\2\0\0\0"] * 2
    )
