"""Token ids of whole texts, for vocabularies that drop white space."""

from __future__ import annotations

import os
import string
import struct
from codecs import charmap_decode
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 600_000
#: Punctuation after a word, which is encoded apart from it.
MARKS = string.punctuation.replace("'", "").encode()
#: How byte-level vocabularies write each byte: visible characters as they are, the others numbered from 256.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = "".join(chr(b) if b in _VISIBLE else chr(256 + b - sum(v < b for v in _VISIBLE)) for b in range(256))


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The vocabulary must be lower-case, drop white space, keep letters apart from
    punctuation and close words with ``</w>``, so that a text's ids are those of
    its words in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark uses the other cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, words: list[bytes]) -> bytes:
        """Little-endian unsigned 32-bit ids of the words."""
        ids = self.ids
        try:
            return b"".join([ids[w] for w in words])
        except KeyError:
            self.learn({w for w in words if w not in ids})
            if len(self.ids) > REMEMBERED:
                self.ids = {}
                self.learn(set(words))
            return b"".join([self.ids[w] for w in words])

    def learn(self, words: Iterable[bytes]) -> None:
        """Remember the ids of words, encoding only what is new about them."""
        known, tokenize = self.ids, self.tokenizer.model.tokenize
        rest = []
        for word in words:
            core = word.rstrip(MARKS)
            text = core.decode("utf-8", "replace").lower()
            if not text.isalpha() or not text.isascii() and max(text) > "\u00ff":
                rest.append(word)
                continue
            # Plain words need none of the steps before the model but their spelling in bytes.
            ids = [t.id for t in tokenize(charmap_decode(text.encode(), "strict", SPELLING)[0])]
            own = struct.pack(f"<{len(ids)}I", *ids)
            if len(core) < len(word):
                marks = word[len(core) :]
                if marks not in known:
                    self._put(marks, self._encode([marks.decode()])[0])
                own += known[marks]
            known[word] = own
        parts = {w: self._parts(w) for w in rest}
        others, letters = [], []
        for part in {p for ps in parts.values() for p in ps if p not in known}:
            (letters if part.decode("utf-8", "replace").isalpha() else others).append(part)
        for at in range(0, len(letters), 1000):
            some = letters[at : at + 1000]
            line = np.array(self._encode([b" ".join(some).decode("utf-8", "replace")])[0], dtype=np.int64)
            stops = np.flatnonzero(self.closes[line]) + 1
            if len(stops) == len(some):
                for word, ids in zip(some, np.split(line, stops)):
                    self._put(word, ids.tolist())
            else:
                others += some
        for part, ids in zip(others, self._encode([p.decode("utf-8", "replace") for p in others])):
            self._put(part, ids)
        for word, ps in parts.items():
            self.ids[word] = b"".join([self.ids[p] for p in ps])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _put(self, word: bytes, ids: list[int]) -> None:
        self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        """The word in lower case and the punctuation after it, which the vocabulary keeps apart."""
        if b"<|" in word:  # special tokens are in lower case only
            return (word,)
        word = word.lower()
        core = word.rstrip(MARKS)
        if core == word or not core[-4:].decode("utf-8", "ignore").lower()[-1:].isalnum():
            return (word,)
        return core, word[len(core) :]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that its words serve later tasks too."""
    return WordEncoder(path)
