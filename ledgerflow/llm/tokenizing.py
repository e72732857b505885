"""Token ids of whole texts from tokenizer files, remembering the ids of words.

Tokenizers split a text before they look up tokens.  Where they always split, texts are cut here,
and each distinct part is encoded once per worker.  Of Latin texts for a vocabulary with word ends,
the distinct words of many texts are encoded together.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

#: Parts whose ids one worker remembers, and their greatest length in characters.
REMEMBERED, SHORT = 800_000, 32
#: Text bytes to encode at once: new words are gathered from all of them.
ENCODED_BYTES = 1 << 20
BLANKS = re.compile(r" \s")
SPACE = re.compile(r" (?=\S)")
#: How texts are split before merging, for a byte-level vocabulary and for Latin text with word ends:
#: contractions, letters, single digits, marks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
LATIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
DIGITS = frozenset("0123456789")
LETTERS_AND_BLANKS = frozenset(" \t\n\rabcdefghijklmnopqrstuvwxyz") | set(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
#: Byte-level vocabularies write each byte as one visible character: itself, or the next from 256 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}


def latin_words(text: str) -> list[str]:
    """The parts of Latin text that are merged on their own, in lower case."""
    text = text.lower()
    others = set(text) - LETTERS_AND_BLANKS
    if "'" in others:
        return WORDS.findall(text)
    for mark in others - DIGITS:
        text = text.replace(mark, f"\0{mark}\0")
    text = text.replace("\0\0", "").replace("\0", " ")  # neighbouring marks stay one part
    for digit in others & DIGITS:
        text = text.replace(digit, f" {digit} ")
    return text.split()


class TextTokenizer:
    """Ids as the tokenizer file gives them, without special tokens around a text.

    A byte-level tokenizer starts a new token at each space before a visible character, and keeps
    the space; one with word ends drops all white space.  Texts that hold one of the file's added
    tokens, such as an end mark, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the worker has one core
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.added = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or r"(?!)")
        self.word_end = content["model"].get("end_of_word_suffix") or ""
        self.keeps_spaces = not self.word_end
        self.known: dict[str, bytes] = {}
        # a word's end is written as a blank, which no word holds
        ranks = {self.token_bytes(token): i for token, i in content["model"]["vocab"].items() if not self.added.fullmatch(token)}
        pattern = PATTERN if self.keeps_spaces else r"[^\s]+\s"
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[i for token, i in ranks.items() if token.endswith(b" ")]] = True
        self.plain = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def token_bytes(self, token: str) -> bytes:
        if self.word_end and token.endswith(self.word_end):
            return bytes(map(BYTE_OF.__getitem__, token.removesuffix(self.word_end))) + b" "
        return bytes(map(BYTE_OF.__getitem__, token))

    def parts(self, text: str) -> list[str]:
        """Keys of the text's parts.  With spaces kept, a key is the word after a space, or a space
        and the text's beginning."""
        if self.added.search(text):
            return [" " + text]
        if not self.keeps_spaces:
            return text.replace("\n", " ").split(" ")
        odd = text.endswith(" ") or BLANKS.search(text)
        head, *words = SPACE.split(text) if odd else text.split(" ")
        return [" " + head, *words]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of parts not met before.  Ordinary ones take a shorter way to the same ids."""
        if self.keeps_spaces:
            return [self.whole([x])[0] if self.added.search(x) else array("I", self.plain.encode_ordinary(x)).tobytes() for x in parts]
        return self.latin_or(parts, self.whole)

    def latin_or(self, texts: list[str], otherwise: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """Ids for a vocabulary with word ends: Latin texts together, the rest as ``otherwise`` gives them."""
        plain = [bool(LATIN.fullmatch(x)) and not self.added.search(x) for x in texts]
        latin = iter(self.encode_latin([x for x, direct in zip(texts, plain, strict=True) if direct]))
        others = iter(otherwise([x for x, direct in zip(texts, plain, strict=True) if not direct]))
        return [next(latin if direct else others) for direct in plain]

    def encode_latin(self, texts: list[str]) -> list[bytes]:
        """Ids of Latin texts; each distinct word of them is merged once."""
        words = [latin_words(text) for text in texts]
        coded = pa.array(list(chain.from_iterable(words)), pa.string()).dictionary_encode()
        merged = self.plain.encode_to_numpy(" ".join(coded.dictionary.to_pylist()) + " ")
        stops = np.flatnonzero(self.closes[merged]) + 1  # a word's ids end with one that closes it
        starts, word = np.append(0, stops)[:-1], coded.indices.to_numpy()
        sizes = (stops - starts)[word]
        ends = np.append(0, np.cumsum(sizes))
        ids = merged[np.arange(ends[-1]) + np.repeat(starts[word] - ends[:-1], sizes)]
        bounds = ends[np.cumsum([0, *map(len, words)])].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(bounds)]

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers, least byte first."""
        return self.encode_by_parts(texts) if self.keeps_spaces else self.latin_or(texts, self.encode_by_parts)

    def encode_by_parts(self, texts: list[str]) -> list[bytes]:
        keys = [self.parts(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*keys) - self.known.keys())
        plain = [key[1:] if key[:1] == " " else " " + key if self.keeps_spaces else key for key in new]
        self.known.update(zip(new, self.encode_parts(plain), strict=True))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in keys]
        for key in new:
            if len(key) > SHORT:
                del self.known[key]
        return ids


@lru_cache(maxsize=2)
def tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, read once per worker."""
    return TextTokenizer(path)
