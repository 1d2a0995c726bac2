"""Token ids of whole texts, as the tokenizers library gives them, with each distinct word encoded once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# At most this many words are remembered; then memory is freed and they are encoded again.
KNOWN_WORDS = 700_000
GROUP_BYTES = 8 << 20
_JOINED = 1 << 16
_WHITE = np.isin(np.arange(256), list(b" \n\t\r"))
_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_MARK = np.array([32 < i < 127 for i in range(256)]) & ~_ALNUM
# White space other than the four characters above, by any definition.
OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")


def text_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[slice, pa.Array]]:
    """A text column in runs of about ``size`` bytes, at least one text each, null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield slice(start, end), column[start:end]


class Words:
    """Some texts cut into words, which together hold every byte.

    A word ends where a text ends, before white space that follows other
    characters, and between ASCII letters or digits and an ASCII mark; with
    ``at_spaces`` only before a space that follows other characters.  ``distinct`` has each word
    once, ``index`` says which of them stand in the texts, and ``ends`` where each
    text ends in ``index``.
    """

    def __init__(self, texts: pa.Array, at_spaces: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        white = _WHITE[data]
        begins = data == 32 if at_spaces else white.copy()
        begins[1:] &= ~white[:-1]
        if not at_spaces:
            begins[1:] |= _MARK[data[1:]] & _ALNUM[data[:-1]]
        bounds = offsets - offsets[0]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        self.distinct: list[bytes] = words.dictionary.to_pylist()
        self.index = words.indices.to_numpy()
        self.ends = np.searchsorted(starts, bounds[1:])


class Remembered:
    """Calls a function once for the new words of each group and remembers its results."""

    def __init__(self, learn: Callable[[list[bytes]], list], limit: int = KNOWN_WORDS):
        self.learn, self.limit, self.known = learn, limit, {}

    def __call__(self, words: list[bytes]) -> list:
        found = list(map(self.known.get, words))
        new = [i for i, x in enumerate(found) if x is None]
        if new:
            if len(self.known) + len(new) > self.limit:
                self.known.clear()
            for i, x in zip(new, self.learn([words[i] for i in new])):
                found[i] = self.known[words[i]] = x
        return found


def expand(index: np.ndarray, parts: list[bytes], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays packed in ``parts``, one after the other in the order of ``index``; and where each one ends."""
    flat = np.frombuffer(b"".join(parts), kind)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // flat.itemsize
    first, sizes = (np.cumsum(sizes) - sizes)[index], sizes[index]
    ends = np.cumsum(sizes)
    return flat[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


class TextEncoder:
    """Encodes texts with a ``.json`` tokenizer file, without adding special tokens.

    A byte-level tokenizer never joins text across the ends of ``Words``, so a text's
    ids are those of its words, one after the other.  Texts with special tokens or rare white space, and texts for other
    tokenizers, are encoded whole.  With ``plain_specials`` the strings of special
    tokens are text like any other.
    """

    def __init__(self, data: bytes, plain_specials: bool = False, limit: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_buffer(data)
        self.model.no_truncation()
        self.model.no_padding()
        self.model.encode_special_tokens = plain_specials
        self.known = Remembered(self._learn, limit)
        spec = json.loads(data)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                        and not spec.get("normalizer"))
        self.special = [] if plain_specials else [token["content"] for token in spec.get("added_tokens") or []]
        # Each character of a byte-level entry stands for one byte.
        vocabulary = self.model.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, encoded as it stands."""
        return [np.array(x.ids, "<u4") for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of words, or ``b"?"`` for those whose texts must be encoded whole.

        Words that begin with white space are joined into longer texts, which are encoded faster.
        """
        out = dict.fromkeys(words, b"?")
        texts = {word: text for word in words if not OTHER_SPACE.search(text := word.decode())}
        alone = [word for word in texts if not _WHITE[word[0]] or word.isspace()]
        out.update(zip(alone, map(np.ndarray.tobytes, self.ids([texts.pop(word) for word in alone]))))
        joined, sizes = list(texts), np.fromiter(map(len, texts), np.int64, len(texts))
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // _JOINED)) + 1).tolist(), len(joined)]
        groups = [slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
        for group, ids in zip(groups, self.ids([b"".join(joined[group]).decode() for group in groups])):
            ends = (np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes[group])) + 1) * 4
            data = ids.tobytes()
            out.update(zip(joined[group], map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        return list(out.values())

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a large binary array without nulls, as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self.ids([text.decode() for text in texts.to_pylist()])
        words = Words(texts)
        parts = self.known(words.distinct)
        whole = np.flatnonzero(np.fromiter((part == b"?" for part in parts), bool, len(parts)))
        again = {*np.searchsorted(words.ends, np.flatnonzero(np.isin(words.index, whole)), "right").tolist()} if len(whole) else set()
        for token in self.special:
            again.update(np.flatnonzero(pc.match_substring(texts, token)).tolist())
        ids, ends = expand(words.index, [b"" if part == b"?" else part for part in parts], "<u4")
        ends = np.append(0, ends)[np.append(0, words.ends)].tolist()
        out = [ids[a:b] for a, b in zip(ends, ends[1:])]
        for i, found in zip(again, self.ids([texts[i].as_py().decode() for i in again])):
            out[i] = found
        return out


@lru_cache(maxsize=2)
def encoder(data: bytes, plain_specials: bool = False) -> TextEncoder:
    """One encoder per tokenizer and worker process, so that later tasks know its words."""
    return TextEncoder(data, plain_specials)
