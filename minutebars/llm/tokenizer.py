"""A ``tokenizers`` wrapper that caches token ids per word."""

import os
import re
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Each Python worker has its own cache, outside the executor heap, and retains it while idle.
_MAX_CACHE_BYTES = 32 << 20
_MAX_CACHED_WORD_LENGTH = 40
# Overhead per cache entry, in addition to its token ids and two bytes per character.
_CACHE_ENTRY_BYTES = 128

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "".join(char for char in map(chr, range(0x41, 0x100)) if char.isalpha())
# Matches a word with its leading whitespace. A period or comma after Latin letters starts a new
# pre-token, and a single line feed before them is its own, so fewer variants of a word are cached.
_PRETOKEN_PATTERN = re.compile(
    f" ?[{_LETTERS}]++(?=[ .,])|\n(?=[{_LETTERS}])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# An added token of this form fits within one pre-token and is never a plain word.
_SPECIAL_TOKEN_PATTERN = re.compile(f"[<\\[][^{_SPACE}]+")
WORD_END = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")

_PROBE_TEXT = (
    f"It's 12 345 o'clock,  I said.\n\nOf the end.\r\n\tÉté ,x.y  \n 東京\xa0 {_LETTERS} ok!\n "
    "a\nline of\nThe end\n "
)


class _TokenIdCache(dict):
    """A cache of packed token ids by word, populated on demand up to a byte limit.

    When full, it evicts the newer half, since common words tend to be seen first.
    """

    __slots__ = ("alphabet", "earlier", "room", "tokenize", "tokenizer")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        # Bytes remaining in the half being filled, and the number of entries in the older half.
        self.room, self.earlier = _MAX_CACHE_BYTES // 2, 0

        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            if not tokenizer.pre_tokenizer:
                return text
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        # Preprocess each letter so plain words can go directly to the model, which is several times faster.
        self.alphabet = {ord(letter): preprocess(letter) for letter in _LETTERS}
        self.alphabet[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))

    def __missing__(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            ids = [token.id for token in self.tokenize(word.translate(self.alphabet))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = _pack_ids(ids)
        if self.room <= 0:
            self.room, self.earlier = _MAX_CACHE_BYTES // 2, self.earlier or len(self)
            for _ in range(len(self) - self.earlier):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
            self.room -= 2 * len(word) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes text like ``tokenizers``, without adding special tokens, truncating or padding.

    Tokenizers that split text into words before merging give a word the same ids in any context, so
    its ids are cached. If a probe text shows otherwise, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ids(self) -> _TokenIdCache:
        return _TokenIdCache(self._tokenizer)

    @cached_property
    def _splits_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip
            or token.rstrip
            or not _SPECIAL_TOKEN_PATTERN.fullmatch(token.content)
            for token in added_tokens
        ):
            return False
        return self._by_word(_PROBE_TEXT) == self._whole(_PROBE_TEXT)

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, _PRETOKEN_PATTERN.findall(text)))

    def encode(self, text: str) -> bytes:
        """Encode text into token ids, packed as ``ID_TYPE``."""
        return self._by_word(text) if self._splits_words else self._whole(text)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into text, including special tokens."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class SharedEncoder:
    """Broadcasts a vocabulary file so that each Python worker reuses one ``Encoder`` across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        """Return this worker's cached encoder."""
        worker_state = self._shared.value
        return worker_state.setdefault("encoder", Encoder(worker_state["definition"]))
