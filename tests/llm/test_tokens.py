"""Chunked encoding gives the ids of the tokenizer libraries."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxilens.llm.tokens import byte_level_encoder, parts, piece_encoder, tokenizer_file, word_encoder

ODD = [
    "", " ", "  ", "a ", " a", "a  b   c\n\n d \t e\x1c \x1c f", "I'm 'll x's don't'", "tail  \n", "\x85x\xa0 y", "A,b;C. 12ab3",
    "<|endoftext|> <s></s><unk>", "é é É́x ΑΣ ΑΣ. ß ŸÿÀ", "中文 字  符\r\n", "🙂 x🙂y", "a\nb\n\n c\n\n\nd \n e\t\nf", "≠ a≠", "́ a", "日本　語   x",
]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, and made-up ones drawn from a few characters."""
    draw = random.Random(5)
    letters = "ab Ée'.\n  1,́\xa0中"
    return ODD + ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(2000)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_ids_equal_plain_encoding(texts, name):
    content = tokenizer_file(name)
    if name.endswith("model"):
        texts = [f" {text}" for text in texts if text]
        encoder = piece_encoder(content)[0]
        expected = SentencePieceProcessor(model_proto=content).encode([text[1:] for text in texts])
    else:
        encoder = word_encoder(content) if name.startswith("word") else byte_level_encoder(content)[0]
        plain = Tokenizer.from_str(content.decode())
        plain.encode_special_tokens = True
        expected = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    ids, sizes = encoder(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_long_texts_are_cut_between_words():
    text = "one two  three\nfour " * 50
    cut = list(parts(text, 16))
    assert "".join(cut) == text and len(cut) > 20
    assert list(parts("x" * 100, 16)) == ["x" * 100]
