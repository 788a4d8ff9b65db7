"""Token ids of texts from public tokenizer files, word by word.

No tokenizer used here ever merges words across white space, so the ids of a
text are the ids of its words in order. Natural text repeats its words far more
often than a tokenizer can encode them: a worker encodes a word once and joins
stored ids afterwards. Ids are kept as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import filterfalse

import numpy as np

#: Words remembered by one worker; it starts afresh beyond that, which bounds its memory.
REMEMBERED_WORDS = 400_000


class WordTokens(dict):
    """Word (UTF-8) to ids (bytes); ``encode`` gives those of a list of words."""

    def __init__(self, encode: Callable[[list[str]], dict[str, bytes]]):
        super().__init__()
        self.encode = encode

    def learn(self, word_lists: Iterable[list[bytes]]) -> None:
        """Encode the words not met yet, all at once, which is faster than one at a time."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new: set[bytes] = set()
        for words in word_lists:
            new.update(filterfalse(self.__contains__, set(words)))
        if new:
            self.update((word.encode(), ids) for word, ids in self.encode([word.decode() for word in new]).items())

    def __missing__(self, word: bytes) -> bytes:
        self.learn([[word]])
        return self[word]

    def ids(self, words: list[bytes]) -> bytes:
        """The ids of ``words``, joined."""
        return b"".join(map(self.__getitem__, words))


def groups(texts: list[bytes], size: int = 4_000_000) -> Iterable[slice]:
    """Slices of ``texts`` of about ``size`` bytes each, so that split words of few texts are held at once."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


#: Punctuation that ends a run of letters wherever it follows one.
ENDS_LETTERS = re.compile(rb"(?<=[a-z])[.,!?;:#$%&*]")
#: Lower-case words that stay one run of letters whatever the tokenizer normalises.
LETTERS = re.compile("[a-zß-öø-ÿœ]+").fullmatch


def bpe_words(text: bytes) -> list[bytes]:
    """Cut ``text`` into parts that ``word_bpe`` may encode one by one: at white space and before punctuation after a letter.

    The tokenizer lower-cases, so upper case is dropped here already, except
    beside what may be a special token.
    """
    if b"<|" in text:
        return text.split()
    return ENDS_LETTERS.sub(rb" \g<0>", text.lower()).split()


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordTokens:
    """Words for a lower-casing ``tokenizers`` file with end-of-word tokens whose pre-tokenizer drops white space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = open_tokenizer(path)
    ends = np.array([s.endswith(b"</w>") for s in token_strings(path)])

    def encode_all(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(words: list[str]) -> dict[str, bytes]:
        # Words of letters alone are encoded many at a time, and told apart by the token that ends each.
        plain = [word for word in words if LETTERS(word)]
        other = [word for word in words if not LETTERS(word)]
        texts = [" ".join(plain[k : k + 1000]) for k in range(0, len(plain), 1000)]
        joined = np.concatenate([*encode_all(texts), np.empty(0, "<u4")])
        stops = (4 * (np.flatnonzero(ends[joined]) + 1)).tolist()
        ids = joined.tobytes()
        found = {word: ids[a:b] for word, a, b in zip(plain, [0, *stops], stops, strict=False)}
        return found | {word: x.tobytes() for word, x in zip(other, encode_all(other), strict=True)}

    return WordTokens(encode)


@lru_cache(maxsize=2)
def token_strings(path: str) -> list[bytes]:
    """Each id's token text, in UTF-8."""
    tokenizer = open_tokenizer(path)
    return [(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


@lru_cache(maxsize=2)
def open_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def open_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> WordTokens:
    """Words for a ``sentencepiece`` model."""
    pieces = open_pieces(path)
    return WordTokens(lambda words: {w: np.array(x, "<u4").tobytes() for w, x in zip(words, pieces.encode(words, num_threads=1), strict=True)})


#: How byte-level rank files expect text to be cut before merging.
RANK_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def rank_bpe(path: str) -> WordTokens:
    """Words for a ``tiktoken`` file of byte-level ranks, each encoded with one space before it."""
    from tiktoken import Encoding

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = Encoding(os.path.basename(path), pat_str=RANK_PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return WordTokens(lambda words: {word: np.array(encode(f" {word}"), "<u4").tobytes() for word in words})
