"""Token ids of whole texts, encoding each distinct word once per task worker."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from starloom.llm.text import WHITESPACE, chunks, utf8, word_hashes

#: The split pattern of vocabularies that drop white space, so that a word's ids do not depend on its neighbours.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_500_000

# An ASCII letter or digit (1) and an ASCII mark (2) never share a token.  An
# apostrophe can (it's), so it splits nothing.
KINDS = np.array(
    [1 if b < 128 and chr(b).isalnum() else 2 if 32 < b < 127 and b != 39 else 0 for b in range(256)], np.uint8
)


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes Arrow string columns with a tokenizer file's text (JSON)."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        first = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        special = [t["content"] for t in spec.get("added_tokens", []) if t["special"]]
        self.by_word = first.get("pattern", {}).get("Regex") == WORD_PATTERN and bool(special) and all(t[:2] == "<|" for t in special)
        if self.by_word:
            self.mark, self.mark_id = special[0], self.tokenizer.token_to_id(special[0])
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, many in one text with a special token between them."""
        found, lengths = [], []
        for i in range(0, len(words), 500):
            (ids,) = self._whole([self.mark.join(words[i : i + 500])])
            cuts = np.flatnonzero(ids == self.mark_id)
            lengths.append(np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1)
            found.append(ids[ids != self.mark_id])
        length = np.concatenate(lengths)
        place = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, *found])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place, self.length = np.insert(self.place, at, place), np.insert(self.length, at, length)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text in order; nulls are empty."""
        data, offsets = utf8(column)
        for first, last in chunks(offsets):
            piece = data[offsets[first] : offsets[last]].tobytes()
            cuts = offsets[first : last + 1] - offsets[first]
            if not self.by_word or b"<|" in piece:  # may hold a special token's text
                yield from self._whole([piece[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])])
                continue
            hashes, bounds, starts = word_hashes(data, offsets[first : last + 1], WHITESPACE, True, KINDS)
            distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self._forget()
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != distinct[inside]
            if new.any():
                ends = np.append(starts[1:], len(piece))
                self._learn(distinct[new], [
                    piece[a:b].strip(b" \t\n\r\x0b\x0c").decode("utf-8", "replace")
                    for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())
                ])
                at = np.searchsorted(self.known, distinct)
            place, length = self.place[at][which], self.length[at][which]
            sums = np.concatenate([[0], np.cumsum(length)])
            ids = self.ids[np.arange(sums[-1]) + np.repeat(place - sums[:-1], length)]
            for a, b in zip(sums[bounds[:-1]], sums[bounds[1:]]):
                yield ids[a:b]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker and vocabulary, so remembered words serve later tasks."""
    return Encoder(vocabulary)


def load_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
