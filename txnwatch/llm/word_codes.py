"""Token ids of texts by a tokenizer that never joins two words, each distinct word encoded once.

A tokenizer that always starts a new token where a space or line end follows another character
gives a text the ids of its words one after the other. So a block of texts needs one
encoding per distinct word, which is far less work than one per text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: A word starts with the white space before it, if that begins with a space or line end.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
SPACES = re.compile(r"\s\s")
#: One word with one space before it.
SPACED_WORD = re.compile(r" \S+")
#: The UTF-8 bytes, as one number, of the white space beyond ASCII.
WIDE_SPACES = [int.from_bytes(chr(i).encode(), "big") for i in range(128, 0x3001) if chr(i).isspace()]


def cut_words(text: str) -> list[str]:
    """The words of a text, each with the white space before it; their concatenation is the text."""
    if "\x1f" in text or SPACES.search(text):
        return WORD_START.split(text)
    # Single spaces and line ends only: marking them and cutting at the marks is several times faster.
    words = text.replace(" ", "\x1f ").replace("\n", "\x1f\n").split("\x1f")
    return words if words[0] or len(words) == 1 else words[1:]


def text_bytes(texts: pa.LargeStringArray | pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each begins and the last one ends."""
    offsets, data = texts.buffers()[1:]
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _after_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place, none of which is the first one, is white space."""
    last = data[places - 1]
    after = (last == 32) | ((last >= 9) & (last <= 13)) | ((last >= 28) & (last <= 31))
    wide = np.flatnonzero(last >= 128)
    third, second, last = (data[np.maximum(places[wide] - back, 0)].astype(np.int64) for back in (3, 2, 1))
    after[wide] = np.isin(second << 8 | last, WIDE_SPACES) | np.isin(third << 16 | second << 8 | last, WIDE_SPACES)
    return after


def cut_all(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of all texts one after the other, as ``cut_words`` gives them, and their number in each text.

    No text may be null or empty.
    """
    data, bounds = text_bytes(texts)
    places = np.flatnonzero((data == 32) | (data == 10))
    places = places[places > 0]
    starts = np.zeros(len(data) + 1, bool)
    starts[places[~_after_space(data, places)]] = True
    starts[bounds] = True
    starts = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words, np.diff(np.searchsorted(starts, bounds))


#: Places of words in a list, all their ids one after the other, and how many ids each word has.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode_joined(words: list[str], places: np.ndarray, encode: Callable[[str], list[int]], opens: np.ndarray,
                  most: int = 10_000, joined: int = 50) -> Iterator[Encoded]:
    """Encode the words at ``places``, which match ``SPACED_WORD``, ``joined`` at a time.

    ``opens`` marks the ids whose tokens begin with a space; only a word's first token does.
    Tokenizers take longer for a word in a long text than in a short one, and a call has its cost too.
    """
    for start in range(0, len(places), most):
        part = places[start : start + most]
        listed = [words[i] for i in part.tolist()]
        found = [encode("".join(listed[i : i + joined])) for i in range(0, len(listed), joined)]
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        firsts = np.flatnonzero(opens[ids])
        if len(firsts) != len(part):
            raise ValueError("the tokenizer joins words")
        yield part, ids, np.diff(firsts, append=len(ids))


def encode_listed(words: list[str], places: np.ndarray, encode: Callable[[list[str]], list[list[int]]],
                  most: int = 10_000) -> Iterator[Encoded]:
    """Encode the words or texts at ``places`` with a function of a list of them."""
    for start in range(0, len(places), most):
        part = places[start : start + most]
        ids = encode([words[i] for i in part])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        yield part, np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum()), lengths


def blocks(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a run of texts into slices of at most ``most`` characters; a longer text has a slice of its own."""
    start, held = 0, 0
    for i, length in enumerate(lengths.tolist()):
        if held and held + length > most:
            yield slice(start, i)
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def splits_at_spaces(tokenizer_json: bytes) -> bool:
    """Whether a ``tokenizers`` file gives a text the ids of its words one after the other.

    That holds for byte-level BPE without a normaliser, prefix, post-processor or special
    strings that take in spaces. Other files are used on whole texts.
    """
    parts = json.loads(tokenizer_json)
    cut = parts["pre_tokenizer"] or {}
    plain = all(
        " " not in token["content"] and not token["lstrip"] and not token["rstrip"] and not token["single_word"]
        for token in parts["added_tokens"]
    )
    byte_level = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
    return plain and byte_level and parts["normalizer"] is None and parts["post_processor"] is None


class WordIds:
    """The ids that one tokenizer gives to words with known codes."""

    def __init__(self, encode: Callable[[list[str]], Iterator[Encoded]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.starts, self.lengths, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def add(self, words: list[str]) -> None:
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        flat, end = [self.flat], len(self.flat)
        for places, ids, sizes in self.encode(words):
            lengths[places], starts[places] = sizes, end + np.cumsum(sizes) - sizes
            flat.append(ids)
            end += len(ids)
        self.flat = np.concatenate(flat)
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The ids of all words one after the other."""
        lengths = self.lengths[codes]
        shift = np.repeat(self.starts[codes] - (np.cumsum(lengths) - lengths), lengths)
        return self.flat[np.arange(len(shift)) + shift]


class WordCodes:
    """Codes of the words seen in this task, and their ids by one or more tokenizers.

    Words are forgotten when they hold over ``most`` characters. Most distinct words of a
    corpus occur once, so that encoding the others anew costs little.
    """

    def __init__(self, *encode: Callable[[list[str]], Iterator[Encoded]], most: int = 1_000_000):
        self.sides, self.most = [WordIds(one) for one in encode], most
        self.codes: dict[str, int] = {}
        self.held = 0

    def look_up(self, words: list[str]) -> np.ndarray:
        """The code of every word; codes hold until the next call."""
        distinct = dict.fromkeys(words)
        new = [word for word in distinct if word not in self.codes]
        if self.held + sum(map(len, new)) > self.most:
            self.codes, self.held, new = {}, 0, list(distinct)
            for side in self.sides:
                side.forget()
        if new:
            self.held += sum(map(len, new))
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            for side in self.sides:
                side.add(new)
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
