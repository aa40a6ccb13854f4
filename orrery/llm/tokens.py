"""Token ids of whole texts, exactly as the tokenizers library gives them, with less work.

Tokenizers of this kind never merge across white space, so a word with the one
blank before it always gets the same ids.  Each Python worker keeps the ids of
the words it has met in a table of bounded size.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from orrery.llm.common import worker_state

#: How byte-level vocabularies without normalisation split a text into words.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")

#: Words that are encoded one by one: special tokens, and letters whose kind or case may differ
#: between the libraries or change the length of a word.
HARD_LATIN = re.compile(rb"[\xca-\xff]|<\|")
HARD_ASCII = re.compile(rb"[\xc8-\xff]|<\|")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Token bytes by id if plain byte-level merges describe the tokenizer, else None."""
    spec = json.loads(tokenizer.to_str())
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (spec["normalizer"] or model["type"] != "BPE" or model["end_of_word_suffix"]
            or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]):
        return None
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32 and b != 173]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}


class _Words(dict):
    """Ids of known words as little-endian 32-bit bytes, in two generations of bounded size.

    A lookup of an unknown word gives None and notes the word in ``missed``.
    """

    def __init__(self, most: int):
        self.most, self.older, self.missed = most // 2, {}, set()

    def __missing__(self, word: bytes) -> bytes | None:
        ids = self.older.get(word)
        if ids is None:
            self.missed.add(word)
        else:
            self[word] = ids
        return ids

    def learn(self, words: list[bytes], ids: list[bytes]) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self.update(zip(words, ids))
        self.missed = set()


def _pieces(data: bytes) -> list[bytes]:
    """The words of a text; one that follows a line end keeps it, the others followed a blank."""
    return data.replace(b"\n", b" \n").split(b" ")


class WordEncoder:
    """Encodes UTF-8 texts; ``most_words`` bounds the table of known words."""

    def __init__(self, path: str, most_words: int = 400_000):
        self.tokenizer = load_tokenizer(path)
        ranks = _byte_ranks(self.tokenizer)
        if ranks:
            self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
            self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.fast = ranks and tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks,
                                                special_tokens={}).encode_ordinary
        self.words = _Words(most_words)

    def encode(self, data: bytes) -> bytes:
        """Ids of ``data`` straight from the tokenizer."""
        return np.array(self.tokenizer.encode(data.decode(), add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word: all are encoded as one text, then cut where the words begin.

        Plain byte-level merges run in a faster library, which gives the same ids.
        """
        text = "".join(w.decode() for w in words)
        if self.fast:
            ids = np.array(self.fast(text), "<u4")
            begins = np.cumsum(self.lengths[ids]) - self.lengths[ids]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            begins = np.array([a for a, _ in found.offsets], np.int64)
            sizes = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
        cuts = np.r_[0, np.searchsorted(begins, np.cumsum(sizes))] * 4
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _learn(self) -> None:
        """Encode the missed words, but for those that end in white space: their ids depend on more."""
        missed = [w for w in self.words.missed
                  if w and w[-1] > 32 and (w[-1] < 128 or not w.decode()[-1].isspace())]
        whole = [w if w[0] == 10 else b" " + w for w in missed]
        hard = HARD_LATIN if self.fast else HARD_ASCII
        if hard.search(b"".join(whole)):
            single = [i for i, w in enumerate(whole) if hard.search(w)]
            ids = [self.encode(whole[i]) for i in single]
            self.words.learn([missed[i] for i in single], ids)
            alone = set(single)
            missed = [w for i, w in enumerate(missed) if i not in alone]
            whole = [w for i, w in enumerate(whole) if i not in alone]
        self.words.learn(missed, self._encode_words(whole) if whole else [])

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes."""
        split = [_pieces(t) for t in texts]
        known = self.words
        found = [[*map(known.__getitem__, s[1:])] for s in split]
        if known.missed:
            self._learn()
            get, older = known.get, known.older
            for at, (ids, s) in enumerate(zip(found, split)):
                if None in ids:
                    found[at] = [i if i is not None else get(w) or older.get(w)
                                 for i, w in zip(ids, s[1:])]
        out = []
        for text, s, ids in zip(texts, split, found):
            if None in ids or ids and s[0] and s[0].decode()[-1].isspace():
                out.append(self.encode(text))
            else:
                out.append(b"".join([self.encode(s[0]) if s[0] else b"", *ids]))
        return out


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; tasks of one worker share it."""
    known = worker_state().setdefault("encoders", {})
    if path not in known:
        known[path] = WordEncoder(path)
    return known[path]
