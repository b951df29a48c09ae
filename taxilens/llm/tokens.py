"""Fast, exact encoding of many texts by published tokenizers inside Python tasks.

A tokenizer never joins what stands on both sides of certain blanks. A text is cut there
into chunks, each distinct chunk is encoded once, and the text's ids are put together from
the chunks' ids. Most words repeat, so this is several times faster than encoding every
text, with the same ids.

The classes take the content of a tokenizer file, not its path: it travels with the job,
so executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import TypeVar

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

T = TypeVar("T")

# Characters encoded at once, and held by the store of encoded chunks: they bound the memory of a task.
PART = 1 << 20
STORE = 1 << 22

# Letters of one and two bytes that no normalisation changes as long as no mark follows.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_CUT = re.compile(r"(?<=\S)(?= \S)")

# How byte-level tokenizers split a text before they look for merges.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# How byte-level vocabularies write each byte: printable ones as themselves, others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = [chr(b if b in _PRINTABLE else 0x100 + _OTHERS.index(b)) for b in range(256)]


def _byte_characters(text: str) -> str:
    """The text as a byte-level vocabulary writes it."""
    return "".join(map(BYTE_CHARACTERS.__getitem__, text.encode())) if not text.isalpha() or not text.isascii() else text


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text cut between words into parts of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def by_size(items: Iterable[T], most: int, size: Callable[[T], int]) -> Iterator[list[T]]:
    """Consecutive items in groups that end where their sizes reach ``most``."""
    group, held = [], 0
    for item in items:
        group.append(item)
        held += size(item)
        if held >= most:
            yield group
            group, held = [], 0
    if group:
        yield group


def flat_ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges (``start``, ``size``), one range after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the first ``counts[0]`` values, of the next ``counts[1]``, and so on."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(counts)], prepend=0)


class Chunks(dict):
    """Numbers the distinct chunks of texts in the order in which they are first seen."""

    def __init__(self, split: Callable[[str], list[str]]):
        super().__init__()
        self._split, self._held = split, 0

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The numbers of all chunks in order, how many each text has, and the new chunks."""
        known = len(self)
        chunks = [self._split(text) for text in texts]
        per_text = np.fromiter(map(len, chunks), np.int64, len(chunks))
        numbers = np.fromiter(map(self.__getitem__, chain(*chunks)), np.int64, per_text.sum())
        new = list(islice(self, known, None))
        self._held += sum(map(len, new))
        return numbers, per_text, new

    def full(self) -> bool:
        """Whether it is time to start anew, as the chunks take too much memory."""
        return self._held > STORE


class PlainEncoder:
    """Encodes texts in parts of bounded size by a function from texts to lists of ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._encode(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain(*found), np.int32, sizes.sum()), sizes

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        if sum(map(len, texts)) <= PART:
            return self._encoded(texts)
        cut = [(i, part) for i, text in enumerate(texts) for part in parts(text)]
        ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for group in by_size(cut, PART, lambda x: len(x[1])):
            found, counts = self._encoded([part for _, part in group])
            ids.append(found)
            np.add.at(sizes, [i for i, _ in group], counts)
        return np.concatenate(ids), sizes


class Encoder(PlainEncoder):
    """Encodes each distinct chunk of the texts once; ``split`` cuts a text into chunks."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]]):
        super().__init__(encode)
        self._split = split
        self._forget()

    def _forget(self) -> None:
        self._chunks = Chunks(self._split)
        self._ids, self._starts, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._chunks.full():
            self._forget()
        numbers, per_text, new = self._chunks.numbers(texts)
        if new:
            ids, sizes = super()._encoded(new)
            self._ids = np.concatenate([self._ids, ids])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._starts = np.cumsum(self._sizes) - self._sizes
        sizes = self._sizes[numbers]
        return self._ids[flat_ranges(self._starts[numbers], sizes)], sums(sizes, per_text)


def word_encoder(content: bytes) -> Encoder:
    """For a tokenizer that ignores case, drops white space, and splits letters, digits and signs.

    Plain runs of letters go straight to the vocabulary; the library's own normalisation
    is for all other chunks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel already
    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.encode_special_tokens = True
    tokenize, is_plain = tokenizer.model.tokenize, re.compile(f"[{LETTERS}]+").fullmatch

    def encode(new: list[str]) -> list[list[int]]:
        others = [chunk for chunk in new if not is_plain(chunk)]
        found = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [
            [token.id for token in tokenize(_byte_characters(chunk.lower()))] if is_plain(chunk) else next(found).ids
            for chunk in new
        ]

    # an apostrophe or a mark after the letters may belong to them
    split = re.compile(f"[{LETTERS}]++(?![^\\x00-&(-\\x7f])|[^\\t\\n\\r ]+")
    return Encoder(split.findall, encode)


def byte_level_encoder(content: bytes) -> tuple[PlainEncoder, list[bytes]]:
    """For a byte-level tokenizer that keeps a blank with the word after it; with each id's bytes.

    The file is the one of the ``tokenizers`` library. Its ids must be in the order of its
    merges, as is usual, since then ``tiktoken`` finds the same ids in less time.
    """
    described = json.loads(content)
    vocabulary, special = described["model"]["vocab"], {x["id"] for x in described["added_tokens"]}
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the tokenizer are not in the order of its merges")
    byte_of = {c: b for b, c in enumerate(BYTE_CHARACTERS)}
    pieces = [b""] * (1 + max([*vocabulary.values(), *special]))
    for piece, number in vocabulary.items():
        if number not in special:
            pieces[number] = bytes(byte_of[c] for c in piece)
    ranks = {piece: number for number, piece in enumerate(pieces) if piece}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    return PlainEncoder(lambda texts: [encoding.encode_ordinary(text) for text in texts]), pieces


def piece_encoder(content: bytes) -> tuple[PlainEncoder, list[bytes]]:
    """For a SentencePiece model that puts a blank before the text; with each id's bytes.

    Takes texts that start with this blank, or parts of texts that start with a line break.
    No piece may hold a blank after another character, or a line break, as is usual: then
    nothing is joined across the start of a part.
    """
    model = SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁|\n", name) for name in names):
        raise ValueError("the model has pieces that join words")

    blank = model.piece_to_id("▁")

    def encode(texts: list[str]) -> list[list[int]]:
        found = model.encode([text[1:] if text[:1] == " " else text for text in texts], num_threads=1)
        # the model adds no blank to an empty text, and one too many before a line break
        return [
            [blank] if text == " " else ids[1:] if text[:1] == "\n" else ids for text, ids in zip(texts, found)
        ]

    pieces = [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    return PlainEncoder(encode), pieces
