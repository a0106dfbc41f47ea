"""Encodes whole texts with a tokenizer whose tokens never span white space."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np

#: White space as Unicode defines it. ``str.split`` also splits at the four ASCII separators.
SPLIT_ONLY_BY_PYTHON = re.compile("[\x1c-\x1f]")
PARTS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

#: Letters of Latin words, and punctuation that ends words. An apostrophe may start a contraction.
LATIN_LETTERS = [c for c in map(chr, range(0x250)) if c.isalpha()]
PUNCTUATION = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read where this runs, so that only the driver needs the
    file. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Remembered(dict):
    """Parts with their ids; those of a missing part are looked up and kept."""

    def __init__(self, look_up: Callable[[str], bytes]):
        self.look_up = look_up

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.look_up(part)
        return ids


class PartEncoder:
    """Encodes the parts between white space and remembers them: texts repeat their words, and a
    look-up is some fifty times faster than an encoding.

    It remembers two generations of parts. A generation is full at ``max_remembered`` parts or
    ``max_chars`` characters and then takes the place of the one before; parts in use move on to the
    new one. A million parts of usual length take some 300 MB, which a reused Python worker keeps."""

    def __init__(self, definition: str, max_remembered: int = 500_000, max_chars: int = 20_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.max_remembered, self.max_chars = max_remembered, max_chars
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = self.letters_of_plain_words(definition)
        self.plain = re.compile(f"( ?[{''.join(map(chr, self.letters.keys() - {32}))}]+)([{re.escape(PUNCTUATION)}]*)") if self.letters else None
        self.forget()

    def pieces(self, text: str) -> list[str]:
        """What the tokenizer gives its model for ``text``."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if self.tokenizer.pre_tokenizer else [normal]

    def letters_of_plain_words(self, definition: str) -> dict[int, str]:
        """What the tokenizer makes of each Latin letter and of a space before a word, if it changes
        words letter by letter, leaves them whole and cuts them from punctuation behind them: its
        model then encodes them directly, some three times faster. Empty for other tokenizers."""
        found = {c: self.pieces(c) for c in LATIN_LETTERS}
        letters = {c: pieces[0] for c, pieces in found.items() if len(pieces) == 1}
        if "a" not in letters or self.pieces("".join(letters)) != ["".join(letters.values())]:
            return {}
        spaced = self.pieces(" a")
        if len(spaced) != 1 or not spaced[0].endswith(letters["a"]):
            return {}
        if any(self.pieces(f"a{p}") != [letters["a"], *self.pieces(p)] for p in PUNCTUATION):
            return {}
        plain = re.compile(f" ?[{''.join(letters)}]*[{re.escape(PUNCTUATION)}]*")
        if any(plain.fullmatch(t["content"]) for t in json.loads(definition)["added_tokens"]):
            return {}
        return str.maketrans(letters | {" ": spaced[0].removesuffix(letters["a"])})

    def forget(self) -> None:
        """Drops all remembered parts."""
        self.known, self.older, self.chars = Remembered(self.look_up), {}, 0

    def make_room(self) -> None:
        """Starts a new generation of remembered parts if this one is full."""
        if len(self.known) > self.max_remembered or self.chars > self.max_chars:
            self.known, self.older, self.chars = Remembered(self.look_up), self.known, 0

    def look_up(self, part: str) -> bytes:
        """The ids of a part that this generation does not know yet."""
        self.chars += len(part)
        if (ids := self.older.get(part)) is not None:
            return ids
        if self.plain and (match := self.plain.fullmatch(part)):
            word, end = match.groups()
            if end:
                return self.known[word] + self.known[end]
            return np.array([t.id for t in self.tokenize(word.translate(self.letters))], "<u4").tobytes()
        return self.encode_all([part])[0]

    def encode_all(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. Those that are no plain words are encoded all at once."""
        self.make_room()
        new = [p for p in {*parts} if p not in self.known and p not in self.older and not (self.plain and self.plain.fullmatch(p))]
        self.known.update(zip(new, self.encode_all(new)))
        self.chars += sum(map(len, new))
        return [self.known[p] for p in parts]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for null."""
        for text in texts:
            self.make_room()
            text = text or ""
            parts = PARTS.findall(text) if SPLIT_ONLY_BY_PYTHON.search(text) else text.split()
            yield b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=2)
def part_encoder(definition: str, max_remembered: int = 500_000) -> PartEncoder:
    """One encoder per Python worker, which keeps its memory between tasks."""
    return PartEncoder(definition, max_remembered)
