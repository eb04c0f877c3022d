"""Exact BPE encoding of texts through a cache of their words."""

from __future__ import annotations

import re
import struct

import tokenizers
from tokenizers import Tokenizer

#: A space or line feed before white space can belong to one token with it.
SPACE_RUNS = re.compile(r" \s"), re.compile(r"\n\s")
WORD_START = re.compile(r"(?= \S)")
#: From here on, letters are left to the library, whose Unicode tables decide.
LATIN_END = "ɐ"
#: Marks that form one piece of their own after a word. An apostrophe may join letters instead.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts as the tokenizers library does, each distinct word once.

    For byte-level BPE files, with or without white space in their tokens. No
    token reaches over a space or line feed between two words, so a text's ids
    are those of its words in a row. Words of Latin letters go straight to the
    library's BPE model, all others through its whole encoder.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 600_000):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.max_words = max_words
        self.spaced, self.plain = _Words(self.library, " "), _Words(self.library, "")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if 2 * (len(self.spaced) + len(self.plain)) > self.max_words:
            self.spaced.age()
            self.plain.age()
        ids = []
        if any(run.search(text) for run in SPACE_RUNS):
            for part in WORD_START.split(text):
                ids.append(self.spaced[part[1:]] if part[:1] == " " else self.plain[part])
            return b"".join(ids)
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            ids += [self.plain[first], *map(self.spaced.__getitem__, rest), self.plain["\n"]]
        return b"".join(ids[:-1])

    def encode_short(self, text: str):
        """The library's own encoding, with offsets."""
        return self.library.encode(text, add_special_tokens=False)


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file, which later tasks of the same Python worker use again.

    Workers may get this module's code anew with each task, so the last encoders
    are kept with the library's module, which stays.
    """
    kept = vars(tokenizers).setdefault("_word_encoders", {})
    if tokenizer_json not in kept:
        while len(kept) > 1:
            del kept[next(iter(kept))]
        kept[tokenizer_json] = WordEncoder(tokenizer_json)
    return kept[tokenizer_json]


class _Words(dict):
    """The ids of words that follow ``before``, found when first asked for.

    Ageing forgets the words that were not asked for since the last time.
    """

    def __init__(self, library: Tokenizer, before: str):
        self.library, self.model = library, library.model
        self.letters, self.before = byte_letters(), before
        self.older: dict[str, bytes] = {}
        # Latin letters do not combine with each other, so a run is normalised letter by letter.
        latin = filter(str.isalpha, map(chr, range(ord(LATIN_END))))
        normalizer = library.normalizer
        self.latin = str.maketrans({c: normalizer.normalize_str(c) if normalizer else c for c in latin})
        keeps_space = library.pre_tokenizer.pre_tokenize_str(" a")[0][0] != "a"
        self.mark = self.letters[ord(" ")] if before and keeps_space else ""

    def age(self) -> None:
        self.older = self.copy()
        self.clear()

    def __missing__(self, word: str) -> bytes:
        if found := self.older.get(word):
            self[word] = found
            return found
        core = word.rstrip(MARKS)
        run = core.translate(self.latin) if core and max(core) < LATIN_END else ""
        if core.isalpha() and run.isalpha():
            ids = self._tokens(self.mark + (run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)))
            if len(core) < len(word):
                ids += self._tokens(word[len(core) :])
        else:
            ids = self.library.encode(self.before + word, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _tokens(self, run: str) -> list[int]:
        return [token.id for token in self.model.tokenize(run)]
