"""A deterministic automaton for a lexicon trie within a Levenshtein distance.

The Levenshtein automaton of a word accepts every string a few edits away.
Here its states are paired with the nodes of a trie that holds the lexicon, and
the pairs are made deterministic once.  Tasks then run all words of a text
through one transition table, a character at a time for all words together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Character classes: no letter, and a letter that no lexicon entry has.
BREAK, OTHER = 0, 1


@dataclass(frozen=True)
class Automaton:
    """``steps[state, class]`` is the next state (0: dead, 1: start).

    ``entry[state]`` is the lexicon entry that a word ending there matches, or
    -1, and ``edits[state]`` its distance.  ``classes`` maps code points.
    """

    steps: np.ndarray
    entry: np.ndarray
    edits: np.ndarray
    classes: np.ndarray

    def match(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match the words at ``starts``; returns the indexes that match, their entries and distances."""
        index, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
        found = []
        while len(index):
            kind = self.classes[points[at]]
            over = kind == BREAK
            hit = over & (self.entry[state] >= 0)
            found.append(np.stack([index[hit], self.entry[state[hit]], self.edits[state[hit]]]))
            state = self.steps[state, kind]
            live = ~over & (state > 0)
            index, state, at = index[live], state[live], at[live] + 1
        all_found = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return tuple(all_found[:, np.argsort(all_found[0], kind="stable")])


def letter_classes(letters: str) -> np.ndarray:
    """Class of each code point of the basic plane, upper case as lower case."""
    known = {c: i + 2 for i, c in enumerate(letters)}
    out = np.zeros(0x10000, np.uint8)
    for point in range(0x10000):
        c = chr(point)
        if c.isalnum() or c in "@$":  # marks that stand in for letters
            out[point] = known.get(c.lower(), OTHER)
    return out


def build(entries: list[tuple[str, bool, int]]) -> Automaton:
    """Build the automaton of ``(text, is_stem, max_edits)`` entries.

    A stem matches every word that starts with it.  Of several matches, the one
    with fewest edits counts, then the earliest entry.
    """
    letters = "".join(sorted({c for text, _, _ in entries for c in text}))
    children: list[dict[int, int]] = [{}]
    ends: list[list[int]] = [[]]
    reach: list[int] = [0]  # most edits that any entry below a node allows
    for number, (text, _, most) in enumerate(entries):
        node = 0
        reach[0] = max(reach[0], most)
        for c in text:
            kind = letters.index(c) + 2
            if kind not in children[node]:
                children[node][kind] = len(children)
                children.append({})
                ends.append([])
                reach.append(0)
            node = children[node][kind]
            reach[node] = max(reach[node], most)
        ends[node].append(number)

    def closed(pairs: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Add what skipping lexicon letters reaches; keep the fewest edits per node."""
        queue = list(pairs)
        while queue:
            node = queue.pop()
            for child in children[node].values():
                cost = pairs[node] + 1
                if cost <= reach[child] and cost < pairs.get(child, 99):
                    pairs[child] = cost
                    queue.append(child)
        return frozenset(pairs.items())

    def outcome(state: tuple[frozenset[tuple[int, int]], int, int]) -> tuple[int, int]:
        """(edits, entry) of a word that ends here."""
        pairs, edits, entry = state
        fits = [(cost, n) for node, cost in pairs for n in ends[node] if cost <= entries[n][2]]
        return min([*fits, (edits, entry)] if entry >= 0 else fits, default=(99, -1))

    def after(state: tuple[frozenset[tuple[int, int]], int, int], kind: int):
        pairs, edits, entry = state
        passed = [(cost, n) for node, cost in pairs for n in ends[node] if entries[n][1] and cost <= entries[n][2]]
        edits, entry = min([*passed, (edits, entry)] if entry >= 0 else passed, default=(99, -1))
        following: dict[int, int] = {}
        for node, cost in pairs:
            options = [(node, cost + 1)]  # a letter too many
            options += [(child, cost + (own != kind)) for own, child in children[node].items()]
            for target, paid in options:
                if paid <= reach[target] and paid < min(following.get(target, 99), edits + 1):
                    following[target] = paid
        return closed(following), edits, entry

    first = (closed({0: 0}), 99, -1)
    numbers, order, rows = {first: 1}, [first], []
    for state in order:  # grows while it is read
        row = [0] * (len(letters) + 2)
        for kind in range(1, len(row)):
            target = after(state, kind)
            if target[0] or target[2] >= 0:
                if target not in numbers:
                    numbers[target] = len(numbers) + 1
                    order.append(target)
                row[kind] = numbers[target]
        rows.append(row)
    ended = [(99, -1), *map(outcome, order)]
    return Automaton(
        np.array([[0] * (len(letters) + 2), *rows], np.int32),
        np.array([entry for _, entry in ended], np.int32),
        np.array([edits for edits, _ in ended], np.int32),
        letter_classes(letters),
    )
