"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the last 16 bytes cuts each text where the text itself says
so. A passage that many documents share is therefore cut alike in all of them,
and a worker encodes its chunks once. A cut may fall inside a word, where ids of
the two sides would not join: a chunk keeps its first and last partial word
unencoded, and at every join the whole word is encoded anew, up to the nearest
white space on both sides. The tokenizer never merges across white space, so
there the ids agree exactly with those of the uncut text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from typedocs.llm.texts import map_texts
from typedocs.llm.word_tokens import WordTokens, bpe_words, groups, token_strings, word_bpe

#: One byte position in so many ends a chunk.
CHUNK_BYTES = 1024
#: Bytes of chunk text that one worker remembers; it starts afresh beyond that.
REMEMBERED_BYTES = 32_000_000
MULTIPLIER = 0x9E3779B1


def cut(text: bytes) -> list[bytes]:
    """Cut ``text`` after each byte at which the hash of the 16 bytes up to it falls in a fixed range."""
    h = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    for step in (1, 2, 4, 8):
        joined = h.copy()
        joined[step:] += h[:-step] * np.uint32(pow(MULTIPLIER, step, 1 << 32))
        h = joined
    ends = np.flatnonzero(h * np.uint32(MULTIPLIER) < np.uint32((1 << 32) // CHUNK_BYTES)) + 1
    bounds = [0, *ends.tolist(), len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False) if a < b]


def partial_words(chunk: bytes) -> tuple[bytes, list[bytes], bytes] | None:
    """First partial word, the whole words between, last partial word; None for a chunk within one word."""
    head = chunk.split(None, 1)[0] if chunk and not chunk[:1].isspace() else b""
    if len(head) == len(chunk):
        return None
    tail = chunk.rsplit(None, 1)[-1] if not chunk[-1:].isspace() else b""
    return head, bpe_words(chunk[len(head) : len(chunk) - len(tail)]), tail


class ChunkTokens:
    """Ids of chunks met by this worker."""

    def __init__(self, words: WordTokens):
        self.words = words
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.held = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        if self.held > REMEMBERED_BYTES:
            self.chunks.clear()
            self.held = 0
        cuts = [cut(text) for text in texts]
        new = {chunk: partial_words(chunk) for chunk in set(chain.from_iterable(cuts)).difference(self.chunks)}
        self.words.learn(parts[1] for parts in new.values() if parts)
        for chunk, parts in new.items():
            self.chunks[chunk] = parts and (parts[0], self.words.ids(parts[1]), parts[2])
            self.held += len(chunk)
        parts = [list(self._parts(chunks)) for chunks in cuts]
        self.words.learn(joint for text in parts for joint, _ in text)
        return [b"".join(chain.from_iterable((self.words.ids(joint), ids) for joint, ids in text)) for text in parts]

    def _parts(self, chunks: list[bytes]) -> Iterator[tuple[list[bytes], bytes]]:
        """For each join between chunks, the word across it; with it, the ids of the whole words after it."""
        word = b""
        for chunk in chunks:
            parts = self.chunks[chunk]
            if parts is None:
                word += chunk
                continue
            yield bpe_words(word + parts[0]), parts[1]
            word = parts[2]
        yield bpe_words(word), b""


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every whole text: id, ``ids`` (little-endian unsigned 32-bit), ``decoded`` (UTF-8).

    A null text counts as empty and has no ids; an empty table gives an empty
    one; repeated rows are encoded each. The file must be of a kind that drops
    white space and joins tokens with a space when decoding.
    """
    return _encoded(docs, tokenizer_path, id_col, text_col, f"{id_col} bigint, ids binary, decoded binary", lambda i, x, d: (i, x, d))


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_and_decode``, with the number of ids and SHA-256 digests in place of the ids and the decoded text.

    Both are made where the text is, so no ids are moved between tasks.
    """
    digest = lambda i, x, d: (i, len(x) // 4, hashlib.sha256(x).hexdigest(), hashlib.sha256(d).hexdigest())
    schema = f"{id_col} bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _encoded(docs, tokenizer_path, id_col, text_col, schema, digest)


def _encoded(docs, path, id_col, text_col, schema, row) -> DataFrame:
    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        chunks, strings = ChunkTokens(word_bpe(path)), token_strings(path)
        for ids, texts in batches:
            for part in groups(texts):
                rows = []
                for i, encoded in zip(ids[part], chunks.encode(texts[part]), strict=True):
                    tokens = np.frombuffer(encoded, "<u4").tolist()
                    rows.append(row(i, encoded, b" ".join(map(strings.__getitem__, tokens))))
                yield list(zip(*rows, strict=True))

    return map_texts(docs, work, schema, id_col, text_col)
