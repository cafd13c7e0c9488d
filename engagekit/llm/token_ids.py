"""Token ids of whole texts with the tokenizers library, pieces that occur often being encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from engagekit.llm.hashing import text_runs

#: A character that is a word with an id of its own when spaces surround it.
SEPARATOR = "\0"
#: Letters that stay letters, one for one, when a tokenizer composes or lower-cases them.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
SIMPLE = re.compile(f" ?[{LETTERS}]+")
#: Pieces whose ids a Python worker remembers.
PIECES = 400_000
#: Bytes of texts that are cut together, and new pieces that are encoded together.
TEXT_RUN = 2_000_000
PIECE_RUN = 100
WORD_RUN = 1000
#: Rows of a batch that are held as Python objects at a time.
ROWS = 500

#: Kinds of UTF-8 bytes. ODD ones may begin a space that is not ASCII; OTHER ones belong to any other such character.
ODD, OTHER, LETTER, DIGIT, MARK, QUOTE, SPACE, BREAK = range(8)
_KNOWN = (LETTER, DIGIT, MARK, QUOTE)


def _kind(byte: int) -> int:
    if byte >= 0x80:
        return ODD if byte in (0xC2, 0xE1, 0xE2, 0xE3) else OTHER
    char = chr(byte)
    if char in " \t\n\v\f\r":
        return SPACE if char == " " else BREAK
    if not char.isprintable():
        return ODD
    return LETTER if char.isalpha() else DIGIT if char.isdigit() else QUOTE if char == "'" else MARK


#: What to do between two bytes: never cut, cut, or look at the byte after or before them first.
CUT, LOOK_AFTER, LOOK_BEFORE = 1, 2, 3


def _between(left: int, right: int) -> int:
    if right in (SPACE, BREAK):
        return CUT if left in _KNOWN else LOOK_AFTER if left in (ODD, OTHER) else 0
    if right not in _KNOWN:
        return 0
    if left == BREAK:
        return LOOK_BEFORE
    # A quote may begin a contraction, and goes with other marks.
    same = left == right or {left, right} == {MARK, QUOTE} or (left, right) == (QUOTE, LETTER)
    return CUT if left in _KNOWN and not same else 0


_KINDS = bytes(map(_kind, range(256)))
_CUTS = bytes(_between(pair >> 3, pair & 7) if pair < 64 else 0 for pair in range(256))


def cuts(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Places at which UTF-8 texts that follow each other can be cut and the parts encoded alone.

    The tokenizers in use part words, numbers, marks and spaces, and never join what lies on
    both sides of a place. ``starts`` are the places where texts start; they are among those found.
    """
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    accents = np.flatnonzero(np.frombuffer(data, np.uint8) == 0xC3)
    if len(accents):
        kinds = kinds.copy()
        second = np.frombuffer(data, np.uint8)[accents + 1]
        accents = accents[(second != 0x97) & (second != 0xB7)]  # the signs for times and divided by
        kinds[accents] = kinds[accents + 1] = LETTER
    what = np.zeros(len(data) + 1, np.uint8)
    what[1:-1] = np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(_CUTS), np.uint8)
    what[starts] = CUT
    # The last of several spaces is parted from them if a word follows in the same text.
    look = np.flatnonzero(what == LOOK_AFTER)
    after = kinds[np.minimum(look + 1, len(data) - 1)]
    what[look[(look + 1 == len(data)) | (what[look + 1] == CUT) & np.isin(look + 1, starts) | np.isin(after, (ODD, SPACE, BREAK))]] = 0
    # A line break stands alone if no other space is before it.
    look = np.flatnonzero(what == LOOK_BEFORE)
    what[look[(look < 2) | ~np.isin(kinds[look - 2], _KNOWN)]] = 0
    what[-1] = 0
    return np.flatnonzero(what)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound the memory of a worker."""
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            yield batch.slice(first, ROWS)


class Encoder:
    """Ids as little-endian unsigned 32-bit numbers; special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.separator = np.frombuffer(self.one(" " + SEPARATOR), "<u4")
        [(piece, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        self.any_case = self.one("A") == self.one("a")
        self.spelled: dict[int, str] = {ord(" "): piece[:-1]}
        self.pieces: dict[str, bytes] = {}
        # The model alone, with the number of characters that each id stands for.
        self.model, suffix = Tokenizer(self.tokenizer.model), self.tokenizer.model.end_of_word_suffix or ""
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = self.model.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token.removesuffix(suffix))

    def one(self, text: str) -> bytes:
        [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def letters(self, words: list[str]) -> None:
        """Learn words of letters, with or without a space before them: each is one piece, so the model alone is asked."""
        for letter in set("".join(words)).difference(map(chr, self.spelled)):
            [(self.spelled[ord(letter)], _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                letter.lower() if self.any_case else letter)
        spelled = [word.translate(self.spelled) for word in words]
        different = dict.fromkeys(spelled)
        every = list(different)
        for first in range(0, len(every), WORD_RUN):
            run = every[first:first + WORD_RUN]
            [encoded] = self.model.encode_batch_fast([" ".join(run)], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, run)))) + 1) * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(run, ends.tolist()):
                different[word] = data[start:end]
                start = end
        self.pieces.update(zip(words, map(different.get, spelled)))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces, those that aren't simple many at a time if spaces can part them."""
        simple, plain = [], []
        for piece in pieces:
            if SIMPLE.fullmatch(piece):
                simple.append(piece)
            elif piece[0] != " " or piece[1:2].isspace() or piece[-1].isspace() or SEPARATOR in piece:
                self.pieces[piece] = self.one(piece)
            else:
                plain.append(piece)
        self.letters(simple)
        for first in range(0, len(plain), PIECE_RUN):
            run = plain[first:first + PIECE_RUN]
            data = self.one("".join([f"{piece} {SEPARATOR}" for piece in run]))
            ends = (np.flatnonzero(np.frombuffer(data, "<u4") == self.separator[-1]) + 1) * 4
            start, gap = 0, self.separator.nbytes
            for piece, end in zip(run, ends.tolist(), strict=True):
                self.pieces[piece] = data[start:end - gap]
                start = end

    def joined(self, data: bytes, bounds: np.ndarray) -> Iterator[bytes]:
        """The ids of each of some texts, whose pieces are looked up together.

        ``data`` has the texts one after the other, ``bounds`` where each starts and the last ends.
        """
        places = np.append(cuts(data, bounds[:-1][np.diff(bounds) > 0]), len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.pieces.get, different))
        new = [at for at, ids in enumerate(found) if ids is None]
        self.learn([different[at] for at in new])
        for at in new:
            found[at] = self.pieces[different[at]]
        while len(self.pieces) > PIECES:
            self.pieces.popitem()
        ids = pa.array(found, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(places, bounds)].tolist()
        every = memoryview(ids.buffers()[2])
        for start, end in zip(ends, ends[1:]):
            yield every[start:end].tobytes()

    def texts(self, texts: pa.Array | list[str | None], end: bytes = b"") -> Iterator[bytes]:
        """The ids of each text, null as empty, with ``end`` after them."""
        for first, last, data, bounds in text_runs(pa.array(texts, pa.string()), TEXT_RUN):
            for ids in self.joined(data.tobytes(), bounds) if len(data) else [b""] * (last - first):
                yield ids + end


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a definition, kept with its pieces for later tasks of the same worker."""
    return Encoder(definition)
