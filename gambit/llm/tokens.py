"""Exact token ids of texts, with a table of words already encoded.

Both supported tokenizer files cut a text before they merge bytes, and never
merge across such a cut. A word between two blanks is therefore encoded the
same wherever it stands, and most words of a corpus have been seen before. The
words of many texts are told apart and looked up in Arrow arrays; only new
ones reach the tokenizer, without the signs that end them.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gambit.llm.shared import kept_by_worker

# Words kept per Python worker; the table starts anew when it is full.
KNOWN_WORDS = 900_000
OTHER_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
# Texts with white space that does not stand alone between two words.
ODD_SPACES = f"^[ \n]|[ \n]$|[ \n][ \n]|[{OTHER_SPACES}]"
# Latin and Cyrillic letters that every version of Unicode knows as letters. The dotted capital I is left
# out, since it has two characters in lower case.
LETTERS = "".join(c for c in map(chr, range(0x530)) if re.match("[A-Za-zªµºÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ]", c))
LETTERS_ONLY = f"^\n?[{LETTERS}]+$"
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # no apostrophe: it can begin a token with the letters after it


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


BYTE_LETTERS = _byte_letters()


class Pieces:
    """Runs of ids, one after the other, numbered from 0."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.ends = ids, np.append(0, np.cumsum(lengths))

    def chosen(self, places: np.ndarray) -> Pieces:
        """The pieces at the given places, in that order."""
        starts = self.ends[places]
        lengths = self.ends[places + 1] - starts
        shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return Pieces(self.ids[shift + np.arange(len(shift))], lengths)


class TextEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian
    unsigned 32-bit integers. Special tokens written in a text are ordinary
    text. ``drops_space`` says that the tokenizer ignores white space.

    A known word is one that follows a blank; with a newline before it, it
    begins a line; with a tab, it is made of signs that follow letters."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = self._ids("a b\n c") == self._ids("a b c")
        self.newline = self._ids("\n")
        self._forget()

    def _forget(self) -> None:
        """Start with nothing at place 0 and the newline at 1; no word has that name."""
        self.known, self.pieces = pa.array(["", "\n\n"]), Pieces(np.array(self.newline, np.uint32), [0, len(self.newline)])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str], letters: int) -> None:
        """Add new words to the known ones. The first ``letters`` of them have
        letters only: each is one unit for the tokenizer's model, which gets it
        directly. All others are cut first."""
        ids, lengths = [], []
        starts = [w[:1] if w[:1] in ("\n", "\t") else "" for w in words]
        bare = [w[1:] if s else w if self.drops_space else " " + w for w, s in zip(words, starts)]
        if letters:
            joined = "\n".join(bare[:letters])
            joined = (joined.lower() if self.drops_space else joined).encode().decode("latin-1").translate(BYTE_LETTERS)
            tokenize = self.tokenizer.model.tokenize
            for word in joined.split(BYTE_LETTERS[10]):
                found = [t.id for t in tokenize(word)]
                lengths.append(len(found))
                ids += found
        for at in range(letters, len(words), 5000):
            for coded in self.tokenizer.encode_batch_fast(bare[at : at + 5000], add_special_tokens=False):
                lengths.append(len(coded.ids))
                ids += coded.ids
        self.known = pa.concat_arrays([self.known, pa.array(words, pa.string())])
        self.pieces = Pieces(np.append(self.pieces.ids, np.array(ids, np.uint32)), np.append(np.diff(self.pieces.ends), lengths))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones; new ones are learned."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        met = pc.fill_null(pc.index_in(self.known, words), len(words)).to_numpy()
        places = np.full(len(words) + 1, -1)
        places[met] = np.arange(len(met))
        new = np.flatnonzero(places[:-1] < 0)
        if len(new):
            plain = pc.match_substring_regex(words.take(pa.array(new)), LETTERS_ONLY).to_numpy(zero_copy_only=False)
            new = np.append(new[plain], new[~plain])
            places[new] = len(self.known) + np.arange(len(new))
            self._learn(words.take(pa.array(new)).to_pylist(), int(plain.sum()))
        return places[:-1]

    def _words(self, words: pa.Array) -> Pieces:
        """The ids of distinct words, each from a newline before it, its letters
        and the signs after them."""
        trimmed = pc.utf8_rtrim(words, SIGNS)
        ended = pc.and_(pc.not_equal(pc.binary_length(trimmed), pc.binary_length(words)), pc.match_substring_regex(trimmed, LETTERS_ONLY))
        signs = pc.binary_join_element_wise("\t", pc.utf8_ltrim(words.filter(ended), "\n" + LETTERS), "")
        parts = pa.concat_arrays([pc.if_else(ended, trimmed, words), signs]).dictionary_encode()
        places = self._places(parts.dictionary)[parts.indices.to_numpy()]
        three = np.zeros((len(words), 3), np.int64)
        three[:, 0] = pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)
        three[:, 1] = places[: len(words)]
        three[ended.to_numpy(zero_copy_only=False), 2] = places[len(words) :]
        joined = self.pieces.chosen(three.ravel())
        return Pieces(joined.ids, np.diff(joined.ends[::3]))

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Ids of each text, the same as the tokenizer gives for it whole."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        whole = {}
        if self.drops_space:
            lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        else:
            odd = pc.match_substring_regex(texts, ODD_SPACES)
            whole = {i: texts[i].as_py() for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()}
            lines = pc.replace_substring(pc.if_else(odd, "", texts), "\n", " \n")
            lists = pc.split_pattern(pc.binary_join_element_wise("\n", lines, ""), " ")
        words = lists.flatten().dictionary_encode()
        found = self._words(words.dictionary).chosen(words.indices.to_numpy())
        cuts = found.ends[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))]
        raw, skipped = found.ids.astype("<u4").tobytes(), 0 if self.drops_space else 4 * len(self.newline)
        out = [raw[a + skipped : b] for a, b in zip((4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist())]
        for i, text in whole.items():
            out[i] = np.array(self._ids(text), "<u4").tobytes()
        return out


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, with the words it has met so far."""
    return kept_by_worker(f"encoder {path}", lambda: TextEncoder(path))
