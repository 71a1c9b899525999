"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Words are forgotten when a worker holds this many.
MAX_WORDS = 1_000_000

# Token ids are kept as little-endian unsigned 32-bit numbers.
ID_BYTES = 4


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenizer_model(path: str | None = None) -> str:
    """The tokenizer's definition, to be sent to the workers (a few MB at most)."""
    return Path(tokenizer_file(path)).read_text(encoding="utf-8")


class WordEncoder(dict):
    """Encodes texts with a tokenizer that never joins characters across white space.

    Text is cut at ASCII white space. A word's ids do not depend on its
    neighbours, so this dictionary keeps them after their first use. The
    tokenizer must cut and map text as the default one does: letter case is
    ignored, a run of letters is one unit, and so is the punctuation after it.
    """

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[str, str] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as packed 32-bit numbers; NULL has none."""
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        if stem.isalpha():
            units = stem.lower().decode()
        elif (letters := stem.decode()).isalpha() and (letters := self.tokenizer.normalizer.normalize_str(letters)).isalpha():
            units = "".join(map(self._mapped, letters))
        else:
            units, stem = "", b""
        if len(stem) == len(word):
            ids = packed(token.id for token in self.model.tokenize(units))
        elif stem:
            ids = self[stem.lower()] + self[word[len(stem):]]
        else:
            ids = packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _mapped(self, letter: str) -> str:
        """The characters that stand for a letter's bytes in the tokenizer's vocabulary."""
        if letter not in self.letters:
            self.letters[letter] = self.as_bytes.pre_tokenize_str(letter)[0][0]
        return self.letters[letter]


def packed(ids) -> bytes:
    return b"".join(i.to_bytes(ID_BYTES, "little") for i in ids)


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(model)
