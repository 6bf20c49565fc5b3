"""Encode texts as token ids using the ``tokenizers`` library."""

import re
import struct
from string import punctuation

import numpy as np
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from curbline.llm.texts import map_text_chunks

_MAX_CACHED_WORDS = 1_300_000
_MAX_CACHED_WORD_BYTES = 48
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x530
_PROBE_TEXT = (
    " Two  words,\tthen\n\nÉclairs: it's\r\n1 2\x0b3\x0c. . ΟΔΟΣ!? dogs' (Straße)"
)


class TokenEncoder:
    """Encodes a text as token ids followed by ``end_id``, packed as little-endian ``dtype`` values.

    The tokenizer is loaded on the driver and broadcast to the executors.

    Args:
        path: Path to the tokenizer's JSON file.
        by_word: Encode each distinct word once and cache its ids, which is several times faster.
            This suits tokenizers that drop whitespace and split letters from punctuation. Raises
            ``ValueError`` if per-word and whole-text encoding differ on a probe text.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array(end_id, self.dtype).tobytes()
        self._by_word = by_word
        self._letters = _build_normalization_map(self._tokenizer) if by_word else {}
        encoder = _WordEncoder(self._tokenizer, {}, self._letters, self.dtype)
        probe = _PROBE_TEXT.encode()
        if by_word and encoder.word_by_word(probe) != encoder.whole(probe):
            raise ValueError(
                f"{path} encodes a word by its context, so it needs whole texts"
            )

    def encoded(self, spark: SparkSession, texts: Column) -> Column:
        """Encode UTF-8 texts into a binary column of packed token ids."""
        # Python workers reuse broadcast values across tasks, so the word cache persists too.
        broadcast_state = spark.sparkContext.broadcast(
            (self._tokenizer, {}, self._letters)
        )
        dtype = self.dtype
        end_bytes = self._end
        by_word = self._by_word

        def encode(chunk: list[bytes]) -> list[bytes]:
            encoder = _WordEncoder(*broadcast_state.value, dtype)
            return [
                ids + end_bytes
                for ids in map(
                    encoder.word_by_word if by_word else encoder.whole, chunk
                )
            ]

        return map_text_chunks(encode, "binary", texts)


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that the pre-tokenizer does not split on to its normalized form.

    Normalization and pre-tokenization dominate the cost of encoding a single word. With this map,
    a word made of these letters can be passed directly to the tokenizer's model.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(token[0].isalpha() for token in added_tokens)
    ):
        return {}
    normalization_map = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABET_CODE_POINT_LIMIT))):
        pieces = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
        if len(pieces) == 1 and pieces[0][0][0] == pieces[0][0][-1] == "a":
            normalization_map[ord(letter)] = pieces[0][0][1:-1]
    return normalization_map


class _WordEncoder:
    def __init__(
        self,
        tokenizer: Tokenizer,
        cache: dict,
        normalization_map: dict[int, str],
        dtype: np.dtype,
    ) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._cache = cache
        self._letters = normalization_map
        self._format = f"<%d{dtype.char}"
        letter_pattern = (
            f"[{''.join(map(chr, normalization_map))}]" if normalization_map else "(?!)"
        )
        self._plain_word = re.compile(
            f"({letter_pattern}+)([{re.escape(punctuation)}]*)"
        )

    def whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._packed(encoding.ids)

    def word_by_word(self, text: bytes) -> bytes:
        get_cached = self._cache.get
        return b"".join(
            [get_cached(word) or self._learn(word) for word in text.split()]
        )

    def _learn(self, word: bytes) -> bytes:
        if not (
            word_match := self._plain_word.fullmatch(word.decode(errors="replace"))
        ):
            ids = self.whole(word)
        elif word_match[2]:
            ids = self.word_by_word(" ".join(word_match.groups()).encode())
        else:
            tokens = self._model.tokenize(word_match[1].translate(self._letters))
            ids = self._packed([token.id for token in tokens])
        if len(self._cache) >= _MAX_CACHED_WORDS:
            self._cache.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self._cache[word] = ids
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(self._format % len(ids), *ids)
