"""Token ids of Arrow string columns, with each distinct word encoded once.

Both kinds of vocabulary never merge across the step from a visible character to a single
space. Texts can therefore be cut there, and the ids of a text are those of its pieces one
after another. Most pieces are common words, so a slice of text holds few distinct ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

#: How byte-level vocabularies split text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces encoded as one text.
STRUNG = 64

_LONG_RUN = 10_000
_RUN = re.compile(rf"\s{{{_LONG_RUN}}}")
_STEP = re.compile("[!-~] [^ ]")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read once on the driver and shipped with the tasks.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@dataclass
class Runs:
    """Values of consecutive items: item ``i`` owns values ``first[i]`` to ``first[i + 1]``."""

    values: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(items: Sequence[Sequence[int]]) -> Runs:
        first = np.zeros(len(items) + 1, dtype=np.int64)
        np.cumsum([len(item) for item in items], out=first[1:])
        return Runs(np.fromiter(chain.from_iterable(items), dtype=np.int64, count=int(first[-1])), first)

    def take(self, index: np.ndarray) -> Runs:
        """The values of the chosen items, one after another."""
        sizes = np.diff(self.first)[index]
        first = np.append(0, np.cumsum(sizes))
        at = np.repeat(self.first[index] - first[:-1], sizes) + np.arange(first[-1])
        return Runs(self.values[at], first)


@dataclass
class Pieces:
    """Texts as numbers of distinct pieces: text ``i`` is ``texts`` item ``i``."""

    distinct: pa.LargeStringArray
    texts: Runs


def pieces_of(texts: pa.Array) -> Pieces:
    """Cuts texts before each single space that follows a visible character.

    Nulls and empty texts have no pieces. A space before another space or at the end of a
    text stays with what precedes it, and so does one after a white space character.
    """
    texts = texts.cast(pa.large_string())
    _, ends_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(ends_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    size = int(bounds[-1] - bounds[0])
    if not size:
        return Pieces(pa.array([], pa.large_string()), Runs(np.empty(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)))
    data = np.frombuffer(data_buffer, dtype=np.uint8, count=size, offset=int(bounds[0]))
    bounds = bounds - bounds[0]
    space = data == 0x20
    cut = np.zeros(size, dtype=bool)
    cut[1:] = space[1:] & _visible(data)[:-1]
    cut[:-1] &= ~space[1:]
    filled = np.diff(bounds) > 0
    cut[bounds[1:][filled] - 1] = False
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    offsets = pa.py_buffer(np.append(starts, size))
    pieces = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
    return Pieces(pieces.dictionary, Runs(pieces.indices.to_numpy(), np.searchsorted(starts, bounds)))


def _visible(data: np.ndarray) -> np.ndarray:
    """Which bytes end a visible character; those of two bytes are visible from U+00C0 on,
    and those of three or more count as hidden, since some are white space."""
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return visible


def _contents(pieces: pa.LargeStringArray) -> Runs:
    """The bytes of strings that own their buffers."""
    _, offsets, data = pieces.buffers()
    if not len(pieces) or data is None:
        return Runs(np.empty(0, dtype=np.uint8), np.zeros(len(pieces) + 1, dtype=np.int64))
    return Runs(np.frombuffer(data, dtype=np.uint8), np.frombuffer(offsets, dtype=np.int64, count=len(pieces) + 1))


class Vocabulary:
    """Encodes pieces of text; ``token_bytes`` tells what each id stands for."""

    token_bytes: list[bytes]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, pieces: pa.LargeStringArray) -> Runs:
        """Ids of pieces that all start with a space.

        Pieces are strung together where a token can't reach across, since a few longer
        texts take less time than many words; the tokens' sizes tell the pieces apart.
        """
        texts = _contents(pieces)
        ends = texts.first[1:]
        last = ~_visible(texts.values)[ends - 1] | (np.arange(len(pieces)) % STRUNG == STRUNG - 1)
        last[-1:] = True
        offsets = pa.py_buffer(np.append(0, ends[last]))
        strings = pa.LargeStringArray.from_buffers(int(last.sum()), offsets, pa.py_buffer(texts.values))
        tokens = Runs.of(self.encode_all(strings.to_pylist()))
        reached = np.append(0, np.cumsum(self.token_sizes[tokens.values]))
        if not np.array_equal(reached[tokens.first[1:]], ends[last]):
            return Runs.of(self.encode_all(pieces.to_pylist()))
        return Runs(tokens.values, np.searchsorted(reached, texts.first))

    @cached_property
    def spelled(self) -> Runs:
        """The bytes of every id."""
        table = Runs.of(self.token_bytes)
        return Runs(table.values.astype(np.uint8), table.first)

    @cached_property
    def token_sizes(self) -> np.ndarray:
        return np.diff(self.spelled.first)

    def unchanged(self, pieces: pa.LargeStringArray, tokens: Runs) -> np.ndarray:
        """Which pieces their tokens spell byte for byte."""
        texts = _contents(pieces)
        bytes_of = self.spelled.take(tokens.values)
        made = Runs(bytes_of.values, bytes_of.first[tokens.first])
        same = np.diff(made.first) == np.diff(texts.first)
        at = np.flatnonzero(same)
        made, texts = made.take(at), texts.take(at)
        wrong = np.append(0, np.cumsum(made.values != texts.values))
        same[at] = np.diff(wrong[made.first]) == 0
        return same


class ByteVocabulary(Vocabulary):
    """Byte-level BPE as a file of the tokenizers library; ``specials`` lets special tokens'
    strings inside texts become these tokens instead of plain text.

    Where ids follow the order of merges, tiktoken gives the same ids several times faster.
    Special tokens and very long runs of white space, which it can't take, go the plain way.
    """

    def __init__(self, content: bytes, specials: bool = False):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(content.decode())
        self._tokenizer.encode_special_tokens = not specials
        added = self._tokenizer.get_added_tokens_decoder()
        self._marks = [token.content for token in added.values()] if specials else []
        ranks = {token: i for i, token in enumerate(self.token_bytes) if i not in added}
        merged = [ranks[self._spelled("".join(pair))] for pair in json.loads(content)["model"]["merges"]]
        ordered = all(a < b for a, b in pairwise(merged))
        self._fast = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}) if ordered else None

    def encode_text(self, text: str) -> list[int]:
        if self._fast and not any(mark in text for mark in self._marks) and not (len(text) > _LONG_RUN and _RUN.search(text)):
            return self._fast.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        plain = self._fast and not self._marks and max(map(len, texts), default=0) <= _LONG_RUN
        return list(map(self._fast.encode_ordinary if plain else self.encode_text, texts))

    @cached_property
    def _letters(self) -> dict[str, int]:
        """Entries spell bytes as characters: printable Latin-1 ones stand for themselves,
        the others for code points from 256 on, in order."""
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        rest = sorted(set(range(256)) - plain)
        return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}

    def _spelled(self, entry: str) -> bytes:
        return bytes(map(self._letters.__getitem__, entry))

    @cached_property
    def token_bytes(self) -> list[bytes]:
        return [self._spelled(self._tokenizer.id_to_token(i)) for i in range(self._tokenizer.get_vocab_size(with_added_tokens=True))]


class PieceVocabulary(Vocabulary):
    """BPE with byte fallback of the sentencepiece library, which puts a space before each text."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that all start with a space, which the library adds back."""
        return self._processor.encode([text[1:] for text in texts], num_threads=1)

    @cached_property
    def token_bytes(self) -> list[bytes]:
        def spelled(i: int) -> bytes:
            piece = self._processor.id_to_piece(i)
            return bytes([int(piece[3:-1], 16)]) if self._processor.is_byte(i) else piece.replace("▁", " ").encode()

        return [spelled(i) for i in range(self._processor.vocab_size())]


def blocks(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in parts that are tokenised one by one with the same result.

    Parts end after a visible character that a single space follows; a text without any
    is one part.
    """
    start = 0
    while len(text) - start > size and (cut := _STEP.search(text, start + size)):
        yield text[start : cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


@lru_cache(maxsize=4)
def byte_vocabulary(content: bytes, specials: bool = False) -> ByteVocabulary:
    """One copy per Python worker, whatever the number of tasks it runs."""
    return ByteVocabulary(content, specials)


@lru_cache(maxsize=4)
def piece_vocabulary(content: bytes) -> PieceVocabulary:
    return PieceVocabulary(content)
