"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
import struct
import unicodedata
from collections.abc import Callable, Sequence
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 64

_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_{}~'
# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_PROBE_TEXT = (
    "The  CAFÉ's\tmenu,\n\n (3.50 €) isn't naïve!? Ещё ΟΔΟΣ 東京. end ".encode()
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def build_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids.

    A tokenizer that lowercases text and drops whitespace gives a word the same ids regardless of context. Such
    tokenizers are detected with a probe text and use a per-word cache, which is several times faster.
    """
    cache = _WordTokenCache(tokenizer)
    return (
        cache.of_text
        if cache.of_text(_PROBE_TEXT) == cache.whole(_PROBE_TEXT)
        else cache.whole
    )


class _WordTokenCache(dict):
    """Cache of packed token ids by word. Alphabetic words bypass the pipeline and go directly to the BPE model."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def whole(self, text: bytes) -> bytes:
        return pack_token_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def __missing__(self, key: bytes) -> bytes:
        word = key.decode()
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        lowercased = stripped.lower()
        # Unlike the tokenizer, Python lowercases a capital sigma differently at the end of a word.
        if (
            not lowercased.isalpha()
            or "Σ" in stripped
            or not unicodedata.is_normalized("NFC", stripped)
        ):
            ids = self.whole(key)
        elif lowercased != word:
            ids = self[lowercased.encode()] + self[word[len(stripped) :].encode()]
        else:
            byte_level_word = (
                word
                if word.isascii()
                else key.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = pack_token_ids([token.id for token in self.merge(byte_level_word)])
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(key) <= MAX_CACHED_WORD_BYTES:
            self[key] = ids
        return ids


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
