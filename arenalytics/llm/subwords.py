"""Subword ids of whole texts, with each distinct piece encoded once.

A byte-level BPE vocabulary splits a text before merging, at places that
neighbouring characters decide: before white space that follows a visible
character, and between letters and other characters. A text can therefore be cut
at such places and its pieces encoded on their own: the ids are the same as for
the whole text, but the tokenizer sees each distinct piece once. Places that
only a longer look could settle are left uncut.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import spread, text_groups, unpacked

VOCABULARY_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

# How texts are split before merging; the rank file does not hold it.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of text cut at a time; pieces stay in arrays, which take less room than lists of words.
GROUP_CHARS = 2_000_000
# New pieces given to a tokenizer at a time; it needs some hundred bytes for each of their characters.
NEW_PIECES = 10_000

# A space and visible characters: such pieces can follow each other in one text.
_SPACED = re.compile(r" \S+")

_BYTES = np.arange(256)


def _table(kind: np.ndarray) -> bytes:
    """For ``bytes.translate``, which is many times faster than indexing: one for each byte of this kind."""
    return kind.astype(np.uint8).tobytes()


_LETTER = _table(np.isin(_BYTES, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)))
_VISIBLE = _table((_BYTES > 0x20) & (_BYTES < 0x7F))
_SPACE = _table(np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", np.uint8)))
# The last byte but one of every white space character outside ASCII.
_SPACE_INSIDE = _table(np.isin(_BYTES, [0xC2, 0x9A, 0x80, 0x81]))
# First bytes of characters outside ASCII none of which is white space.
_VISIBLE_FIRST = _table((_BYTES >= 0xC3) & (_BYTES < 0xE0))


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of the UTF-8 text ``data``."""
    padded = bytes(2) + data.tobytes()
    earlier, last, here = slice(-2), slice(1, -1), slice(2, None)
    of_kind = lambda table: np.frombuffer(padded.translate(table), bool)
    letter, visible = of_kind(_LETTER), of_kind(_VISIBLE)
    before = np.frombuffer(padded, np.uint8)[last]
    starts = of_kind(_SPACE)[here] & (visible[last] | (before >= 0x80) & ~of_kind(_SPACE_INSIDE)[earlier])
    starts |= letter[last] & ~letter[here] & (data < 0x80)
    # An apostrophe may belong to the letters after it, as in "it's".
    starts |= letter[here] & visible[last] & ~letter[last] & (before != ord("'"))
    starts |= (before == ord("\n")) & visible[earlier] & (visible | of_kind(_VISIBLE_FIRST))[here]
    return starts


def vocabulary_path(name: str = VOCABULARY_FILE, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _json_vocabulary(path: str):
    """Batch encoder and vocabulary of a file of the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Marker strings such as an end-of-text tag are ordinary text here.
    tokenizer.encode_special_tokens = True
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for piece, i in tokenizer.get_vocab().items() if piece.startswith("Ġ")]] = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode, opens


def _rank_vocabulary(path: str):
    """The same for a rank file of the tiktoken library, which is faster on words not met before."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    coding = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
    opens = np.zeros(max(ranks.values()) + 1, bool)
    opens[[rank for piece, rank in ranks.items() if piece.startswith(b" ")]] = True
    return lambda texts: list(map(coding.encode_ordinary, texts)), opens


class SubwordEncoder:
    """Encodes texts to ids; remembers up to ``memory`` distinct pieces between calls."""

    def __init__(self, vocabulary: str, memory: int = 400_000):
        read = _rank_vocabulary if vocabulary.endswith(".tiktoken") else _json_vocabulary
        self._encode_texts, self.opens_word = read(vocabulary)
        self._memory = memory
        self._pieces: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, those that start with a space in one call."""
        spaced = list(filter(_SPACED.fullmatch, pieces))
        ids = np.array(self._encode_texts(["".join(spaced)])[0], np.uint32)
        cuts = (np.flatnonzero(self.opens_word[ids]) * 4).tolist()
        if len(cuts) == len(spaced):
            data = ids.tobytes()
            self._pieces.update(zip(spaced, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)]))))
        rest = [p for p in pieces if p not in self._pieces]
        self._pieces.update(zip(rest, (array("I", ids).tobytes() for ids in self._encode_texts(rest))))

    def _piece_ids(self, distinct: list[str]) -> list[bytes]:
        if len(self._pieces) > self._memory:
            self._pieces = {}
        found = list(map(self._pieces.get, distinct))
        places = [i for i, ids in enumerate(found) if ids is None]
        for start in range(0, len(places), NEW_PIECES):
            some = places[start : start + NEW_PIECES]
            new = [distinct[i] for i in some]
            self._learn(new)
            for i, piece in zip(some, new):
                found[i] = self._pieces[piece]
        return found

    def word_ids(self, distinct: list[str]) -> list[bytes]:
        """Ids of each word as it stands after a space, as little-endian unsigned 32-bit integers."""
        return self._piece_ids([" " + w for w in distinct])

    def joined_word_ids(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, each as it stands after a space, and how many each has.

        Words are encoded together and not remembered, which is several times faster if most are new.
        """
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(distinct), NEW_PIECES):
            words = distinct[start : start + NEW_PIECES]
            text = " " + " ".join(words)
            # White space inside a word could join the space after it.
            if len(text.split()) == len(words):
                found = np.array(self._encode_texts([text])[0], np.uint32)
                opening = np.flatnonzero(self.opens_word[found])
                if len(opening) == len(words):
                    ids.append(found)
                    lengths.append(np.diff(opening, append=len(found)))
                    continue
            pieces = self.word_ids(words)
            ids.append(np.frombuffer(b"".join(pieces), np.uint32))
            lengths.append(np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4)
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = pa.array(texts, pa.large_string())
        edges = np.frombuffer(joined.buffers()[1], np.int64, len(texts) + 1)
        if not edges[-1]:
            return np.zeros(0, np.dtype("<u4")), np.zeros(len(texts), np.int64)
        starts = np.append(piece_starts(np.frombuffer(joined.buffers()[2], np.uint8, edges[-1])), True)
        starts[edges] = True
        bounds = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(bounds), joined.buffers()[2]]
        coded = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).dictionary_encode()
        codes, pieces = coded.indices.to_numpy(), self._piece_ids(unpacked(coded.dictionary))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        pool = np.frombuffer(b"".join(pieces), np.dtype("<u4"))
        per_piece = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(per_piece)])[np.searchsorted(bounds, edges)]
        return pool[spread(per_piece, (np.cumsum(lengths) - lengths)[codes])], np.diff(ends)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)``: the ids of all texts one after the other, and how many each has."""
        if not texts:
            return np.zeros(0, np.dtype("<u4")), np.zeros(0, np.int64)
        done = [self._encode_group(texts[a:b]) for a, b in text_groups(texts, GROUP_CHARS)]
        return np.concatenate([ids for ids, _ in done]), np.concatenate([n for _, n in done])


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> SubwordEncoder:
    """One encoder for all tasks of a Python worker: later tasks know the pieces of earlier ones."""
    return SubwordEncoder(vocabulary)
