"""Ids of the word encoder against the tokenizer on whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripworks.llm.tokens import encoded_texts

# Made-up texts with the encoder's divider, odd white space, and strings of special tokens.
TEXTS = ["", " ", "0", " 0", "a 0 b", "0 0 0", "x  y\n z 0\n", "<|endoftext|> a", "it's 0's '0 10 ０ ٠", "a b ́c", "\n", "a ", " a",
         "é é É", "1 2 3 a1 b2", "word word word", "- - -", "a" * 3000 + " b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    for texts in (TEXTS, TEXTS[::-1], TEXTS[3:7], [None], []):
        found = [ids.tolist() for ids in encoded_texts(path, pa.array(texts, pa.string()), 7)]
        assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 7] for text in texts]
