"""Token counts and token ids of whole texts.

Tokenizers of the ``tokenizers`` library that split on white space first give a
text the concatenated tokens of its white-space separated pieces. So each text
is cut there, also a very long one, and a distinct piece is encoded once
per worker while it keeps coming back, in batches of about equal bytes.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function

#: Bytes of distinct pieces encoded in one call.
BATCH_BYTES = 1 << 16
#: Bytes of text whose pieces are looked up together.
GROUP_BYTES = 1 << 21
#: About as many distinct pieces are remembered per worker; those not met lately go first.
REMEMBERED = 200_000
#: Longer pieces are encoded each time, so that memory stays bounded.
LONGEST_REMEMBERED = 64
#: Punctuation that is a token run of its own after a letter. The apostrophe can
#: start a contraction and ``>`` can end a special token, so they are not here.
TRAILING = b".,;:!?*%&$#|"
ENDS_IN_LETTER = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])\Z").search
#: Lower-case words whose ids a model may give alone, each pattern with words to try it on.
PLAIN_WORDS = {"[a-z\u00df-\u00f6\u00f8-\u00ff]+": ("the", "zqxv", "gr\u00f6\u00dfe", "d\u00e9j\u00e0", "\u00ed\u00f1\u00ff"),
               "[a-z]+": ("the", "a", "international", "zqxv", "thingandthe"),
               "(?!)": ()}
#: Byte-level models write a byte as the character of that number, and the bytes that
#: have no visible one as the characters from 256 on.
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class PieceEncoder:
    """Looks up ``measure`` of the token ids of each white-space separated piece."""

    def __init__(self, path: str, measure: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.folds_case = '"Lowercase"' in self.tokenizer.to_str()[:20_000]
        # Where the model alone gives a plain word the same ids, it saves the steps before it.
        self.model = self.tokenizer.model
        self.plain = next(re.compile(pattern).fullmatch for pattern, words in PLAIN_WORDS.items()
                          if all(self._by_model(w.encode()) == self.tokenizer.encode(w, add_special_tokens=False).ids
                                 for w in words))
        self.measure = measure
        # Two generations: pieces that keep coming back survive when the older one goes.
        self.recent: dict[bytes, object] = {}
        self.older: dict[bytes, object] = {}

    def _by_model(self, word: bytes) -> list[int]:
        characters = word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.model.tokenize(characters)]

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """The white-space separated pieces of each text; a text's ends can give empty ones."""
        if self.folds_case:
            # Lower case first lets more pieces coincide. A special token's name keeps
            # its case, and a combining mark may compose with only one case of a letter.
            texts = pc.if_else(pc.match_substring_regex(texts, "<\\||[\u0300-\u036f]"), texts, pc.ascii_lower(texts))
        return pc.ascii_split_whitespace(texts)

    def measures(self, pieces: list[bytes]) -> list:
        """The measures of distinct pieces, encoding only those not remembered."""
        recent, older = self.recent.get, self.older.get
        measures = list(map(recent, pieces))
        missing = [i for i, value in enumerate(measures) if not value]
        values = {pieces[i]: older(pieces[i]) for i in missing}
        parts = {piece: self._parts(piece) for piece, value in values.items() if not value}
        cores = {part for both in parts.values() for part in both}
        found = {part: recent(part) or older(part) for part in cores}
        found.update(self._encoded([part for part, value in found.items() if not value]))
        values.update((piece, found[both[0]] if len(both) == 1 else found[both[0]] + found[both[1]])
                      for piece, both in parts.items())
        for i in missing:
            measures[i] = values[pieces[i]]
        if len(self.recent) > REMEMBERED // 2:
            self.recent, self.older = {}, self.recent
        for new in (values, found):
            self.recent.update(new if max(map(len, new), default=0) <= LONGEST_REMEMBERED else
                               {piece: value for piece, value in new.items() if len(piece) <= LONGEST_REMEMBERED})
        return measures

    def _encoded(self, parts: list[bytes]) -> Iterator[tuple[bytes, object]]:
        batch, size = [], 0
        for part in parts:
            if self.plain(part.decode("utf-8", "replace")):
                yield part, self.measure(self._by_model(part))
                continue
            batch.append(part)
            size += len(part)
            if size >= BATCH_BYTES:
                yield from self._encoded_batch(batch)
                batch, size = [], 0
        yield from self._encoded_batch(batch)

    def _encoded_batch(self, batch: list[bytes]) -> Iterator[tuple[bytes, object]]:
        encoded = self.tokenizer.encode_batch_fast([part.decode("utf-8", "replace") for part in batch],
                                                   add_special_tokens=False)
        return zip(batch, [self.measure(e.ids) for e in encoded])

    @staticmethod
    def _parts(piece: bytes) -> tuple[bytes, ...]:
        """The piece, or the piece without its final punctuation and that punctuation."""
        core = piece.rstrip(TRAILING)
        if core and core != piece and ENDS_IN_LETTER(core[-2:]):
            return core, piece[len(core):]
        return (piece,)

    def lookup(self, texts: pa.Array) -> Iterator[tuple[list, pa.Array, np.ndarray]]:
        """For some texts at a time: measures, the position there of each piece's measure,
        and where each text's pieces begin and end among those positions."""
        texts = pc.fill_null(texts, "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            before = size[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(size, before + GROUP_BYTES)))
            lists = self.pieces(texts.slice(first, end - first))
            coded = lists.flatten().dictionary_encode()
            distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
            offsets = lists.offsets.to_numpy()
            yield self.measures(distinct), coded.indices, offsets - offsets[0]
            first = end


@functools.lru_cache(maxsize=2)
def length_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path, len)


@functools.lru_cache(maxsize=2)
def id_encoder(path: str) -> PieceEncoder:
    """Measures are the ids as little-endian unsigned 32-bit integers."""
    return PieceEncoder(path, lambda ids: struct.pack(f"<{len(ids)}I", *ids))


def token_ids(texts: pa.Array, tokenizer_path: str) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    for ids, positions, edges in id_encoder(tokenizer_path).lookup(texts):
        joined = pa.array(ids, pa.large_binary()).take(positions)
        starts = np.frombuffer(joined.buffers()[1], np.int64)[edges]
        data = memoryview(joined.buffers()[2] or b"")
        for start, end in zip(starts[:-1], starts[1:]):
            yield bytes(data[start:end])


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """The number of tokens of a text column, without added special tokens.

    NULL and empty texts have none. Only lengths leave the worker. The path must
    be readable on every executor.
    """
    @text_function("long")
    def count(column: pa.Array) -> pa.Array:
        counts = [np.zeros(0, np.int64)]
        for lengths, positions, edges in length_encoder(tokenizer_path).lookup(column):
            total = np.append(0, np.cumsum(np.array(lengths, np.int64)[positions.to_numpy()]))
            counts.append(np.diff(total[edges]))
        return pa.array(np.concatenate(counts))

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, context_tokens: int = 2048,
                      text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``context_tokens``).

    Columns of these names are replaced; every input row gives one row, repeated
    rows too. NULL texts count as empty.
    """
    return (docs.withColumn("n_tokens", token_count(F.col(text), tokenizer_path))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > context_tokens))
