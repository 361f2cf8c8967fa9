"""Encoding texts with a public tokenizer, word by word through a cache in each Python worker.

A space between two other characters always starts a new word for the tokenizers used here, so a
text's ids are those of its words joined. Most words repeat; each worker keeps the ids of the words
it met and hands only new ones to the tokenizer library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from string import punctuation

import numpy as np
import tiktoken
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 5_000
#: How byte-level tokenizers without an end-of-word mark cut a text into words.
GPT_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WHITE_RUN = re.compile(r"\s\s")
#: Control characters that ``str.split`` takes for white space and tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_OPEN: dict[str, Callable] = {}


def words(text: str) -> list[str]:
    """Cut a text at every single space that stands between two characters that aren't space."""
    if text[:1].isspace() or text[-1:].isspace() or _WHITE_RUN.search(text):
        return _LONE_SPACE.split(text)
    return text.split(" ") if text else []


def spaced(text: str) -> list[str]:
    """Cut a text at all white space, for tokenizers that drop it."""
    return words(text) if _SEPARATORS.search(text) else text.split()


class WordEncoder:
    """Looks up what ``encode`` gives for each word, with a bounded cache.

    ``encode`` must see a word as it would after a space. No special token may hold a space.
    """

    def __init__(self, encode: Callable[[list[str]], list], split: Callable[[str], list[str]] = words, never_split: str = ""):
        """``split`` cuts a text into words; texts that hold ``never_split`` are encoded whole."""
        self.encode, self.split, self.never_split, self.known, self.cache = encode, split, never_split, {}, {}

    def __call__(self, texts: list[str]) -> Iterator[list]:
        """For each text in turn, what each of its words encodes to."""
        cache = self.cache
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[at : at + TEXTS_AT_ONCE]
            whole = {i for i, t in enumerate(some) if self.never_split in t} if self.never_split else set()
            split = [[] if i in whole else self.split(t) for i, t in enumerate(some)]
            if len(cache) > CACHED_WORDS:
                cache.clear()
            if not cache:
                cache.update(self.known)
            new = list(set(chain.from_iterable(split)).difference(cache))
            for k in range(0, len(new), WORDS_AT_ONCE):
                cache.update(zip(new[k : k + WORDS_AT_ONCE], self.encode(new[k : k + WORDS_AT_ONCE]), strict=True))
            for i, ws in enumerate(split):
                yield self.encode([some[i]]) if i in whole else list(map(cache.__getitem__, ws))


class _Merges:
    """A tokenizer file's merges as ranks of byte strings, which short words are encoded with faster.

    ``mark`` is a byte that stands for the end of a word where the vocabulary tells it apart.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.mark = "\x01" if self.suffix else ""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

        def raw(token: str) -> bytes:
            ends = self.suffix and token.endswith(self.suffix)
            return bytes(letters[c] for c in (token.removesuffix(self.suffix) if ends else token)) + (self.mark.encode() if ends else b"")

        if not self.suffix:  # ids follow the order of the merges, so they are the ranks
            ranks = {raw(t): i for t, i in model["vocab"].items() if not t.startswith("<|")}
            self.encode = tiktoken.Encoding("merges", pat_str=GPT_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            return
        ranks = {bytes([b]): b for b in range(256)}
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        for token in [*(c + self.suffix for c in letters), *merged]:
            ranks.setdefault(raw(token), len(ranks))
        special = {t for t in model["vocab"] if t.startswith("<|")}
        ids = {raw(t): i for t, i in model["vocab"].items() if t not in special}
        self.ids = np.array([ids.get(token, 0) for token in ranks], "<u4")
        self.ends = np.array([token.endswith(b"\x01") for token in ranks])
        self.encode = tiktoken.Encoding("merges", pat_str=r"[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tails: dict[str, bytes] = {"": b""}

    def __call__(self, new: list[str]) -> list[bytes | None]:
        """The ids of each word as bytes; None for what only the tokenizer itself splits rightly.

        Plain words are lower-cased and encoded in one go; ids that end a word tell them apart again. Punctuation
        after a word is a word of its own.
        """
        out: list[bytes | None] = [None] * len(new)
        place, stems, tails = [], [], []
        for i, word in enumerate(new):
            stem = word.rstrip(punctuation)
            low = stem.lower()
            if stem.isalpha() and low.isalpha() and "Σ" not in stem:
                tail = word[len(stem) :]
                if tail not in self.tails:
                    if len(tail) > 8:
                        continue
                    self.tails[tail] = self.ids[self.encode(tail + self.mark)].tobytes()
                place.append(i), stems.append(low), tails.append(self.tails[tail])
        text = "".join([s + self.mark for s in stems])
        if not text or not unicodedata.is_normalized("NFC", text):
            return out
        got = np.array(self.encode(text), np.int64)
        ids, start = self.ids[got].tobytes(), 0
        for i, tail, end in zip(place, tails, (4 * (np.flatnonzero(self.ends[got]) + 1)).tolist(), strict=True):
            out[i] = ids[start:end] + tail
            start = end
        return out


def id_encoder(path: str) -> Callable[[list[str]], Iterator[list[bytes]]]:
    """This worker's encoder for a tokenizer file. For each text it gives the ids as little-endian
    32-bit integers, in one or more pieces.

    Vocabularies that mark the ends of words go through the word cache; others are fast enough
    without. Texts with something like a special token are left to the tokenizer itself.
    """
    if path not in _OPEN:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, merges = Tokenizer.from_file(path), _Merges(path)
        slow = lambda texts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def encode(new: list[str]) -> list[bytes]:
            out = merges(new)
            rest = [i for i, ids in enumerate(out) if ids is None]
            for i, ids in zip(rest, slow([new[i] for i in rest]), strict=True):
                out[i] = ids
            return out

        whole = lambda texts: (slow([t]) if "<|" in t else [array("I", merges.encode(t)).tobytes()] for t in texts)
        _OPEN[path] = WordEncoder(encode, spaced) if merges.suffix else whole
    return _OPEN[path]


def length_encoder(path: str, known: dict[str, int]) -> WordEncoder:
    """This worker's encoder for a sentencepiece model: each word gives its number of tokens."""
    if path not in _OPEN:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        _OPEN[path] = WordEncoder(lambda new: list(map(len, model.encode(new, num_threads=1))) if new else [], never_split="\u2581")  # the model reads this character as a space
    encoder = _OPEN[path]
    if known and encoder.known is not known:
        encoder.known = known
        encoder.cache.update(known)
    return encoder
