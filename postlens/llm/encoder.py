"""Token ids of many texts, with words that were seen before taken from memory.

The supported tokenizers never join characters across a single space that stands
between two other characters, so a text can be cut there and each piece encoded
once. Texts whose pieces might depend on each other (runs of white space, special
strings) go through the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces kept in memory by one Python worker; beyond that only recent ones stay.
REMEMBERED = 600_000
#: Characters encoded at a time.
STRETCH = 1 << 22
#: Runs of Latin letters and of other characters: between them every supported tokenizer
#: cuts, but for an apostrophe and the letters outside these ranges.
RUNS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+|[^A-Za-zÀ-ÖØ-öø-ÿ]+")
UNSURE = frozenset("'ªµº")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _letters_of_bytes() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class Encoder:
    """Ids as bytes: little-endian unsigned 32-bit numbers, four bytes a token."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes | None] = {}
        self.firsts: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.letters = _letters_of_bytes()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        steps = config.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        normal = [n.get("type") for n in (config.get("normalizer") or {}).get("normalizers", [])]
        byte_level = {"type": "ByteLevel", "add_prefix_space": False}
        whole_words = len(steps) == 1 and steps[0].get("use_regex") and steps[0].items() >= byte_level.items() and not config.get("normalizer")
        bare_words = len(steps) == 2 and steps[0].get("behavior") == "Removed" and steps[1].items() >= byte_level.items() and normal == ["NFC", "Replace", "Lowercase"]
        #: Tokenizers of other kinds get whole texts.
        self.by_piece, self.space, self.lower = bool(whole_words or bare_words), self.letters[32] if whole_words else "", bool(bare_words)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str, space: str) -> bytes:
        """The ids of one word of Latin letters, after a space or not."""
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(space + word)]).tobytes()

    def _runs(self, piece: str) -> bytes:
        """The ids of a piece that begins with a Latin letter, run by run."""
        word, *rest = RUNS.findall(piece)
        out = self.pieces.get(word) or self._word(word, self.space)
        for k, run in enumerate(rest, 1):
            if k % 2 and k < len(rest):
                # White space is cut differently before a letter: encode one with it, and drop its id.
                if run not in self.inner:
                    self.inner[run] = self._ids([run + "a"])[0][:-4]
                out += self.inner[run]
                continue
            if run not in self.firsts:
                self.firsts[run] = self._ids([run])[0] if k % 2 else self._word(run, "")
            out += self.firsts[run]
        return out

    def _learn(self, pieces: list[str], heads: list[str], special: list[str]) -> None:
        """Looks up the ids of distinct ``pieces`` behind a space and of ``heads`` of texts."""
        known = self.pieces
        if len(known) > REMEMBERED:
            known = self.pieces = {p: known[p] for p in pieces if p in known}
            self.firsts.clear()
            self.inner.clear()
        others = []
        for piece in [p for p in pieces if p not in known]:
            if piece.isascii() and piece.isalpha():
                known[piece] = self._word(piece, self.space)
            elif not piece or piece[0].isspace() or any(s in piece for s in special):
                known[piece] = None  # may be encoded together with what stands before the space
            elif piece[0].isalpha() and max(piece) <= "\u00ff" and UNSURE.isdisjoint(piece):
                known[piece] = self._runs(piece)
            else:
                others.append(piece)
        known.update(zip(others, self._ids([" " + p for p in others])))
        new = list(set(heads) - self.firsts.keys())
        self.firsts.update(zip(new, self._ids(new)))

    def _stretch(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._ids(texts)
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        # By way of numpy, Arrow makes strings several times as fast.
        pieces, heads = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), [t.partition(" ")[0] for t in texts]
        self._learn(pieces, heads, [s for s in self.special if any(s in t for t in texts)])
        # Rows of one table of ids: the distinct pieces, then the head of each text.
        table = [*map(self.pieces.__getitem__, pieces), *map(self.firsts.__getitem__, heads)]
        row, first = np.array(coded.indices), np.array(split.offsets)
        row[first[:-1]] = len(pieces) + np.arange(len(texts))
        unsure = np.flatnonzero(np.array([ids is None for ids in table])[row])
        table = [ids or b"" for ids in table]
        size = np.fromiter(map(len, table), np.int64, len(table)) // 4
        n = size[row]
        end = np.cumsum(n)
        place = np.repeat((np.cumsum(size) - size)[row] - end + n, n) + np.arange(end[-1])
        ids = np.frombuffer(b"".join(table), np.uint32)[place].tobytes()
        cuts = (4 * np.append(0, end)[first]).tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for k in np.unique(np.searchsorted(first, unsure, "right") - 1).tolist():
            out[k] = self._ids([texts[k]])[0]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without added special tokens."""
        out, at, size = [], 0, 0
        for k, text in enumerate(texts, 1):
            size += len(text)
            if size >= STRETCH or k == len(texts):
                out += self._stretch(texts[at:k])
                at, size = k, 0
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder a file and Python worker, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
