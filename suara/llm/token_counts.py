"""Token counts by greedy longest match, in one pass over each word's bytes."""

from __future__ import annotations

import base64
from collections import deque
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

from suara.llm.frames import with_text_columns
from suara.llm.words import split_words

#: Largest vocabulary that is broadcast to the executors (about 100 MB as an automaton).
MAX_PIECES = 1_000_000
#: Word counts a task remembers before it starts afresh.
MEMO_WORDS = 500_000


@dataclass
class Automaton:
    """A vocabulary trie whose failure links also say how many pieces they finish.

    ``child`` maps ``node * 256 + byte`` to a node. Where a node has no child for the next
    byte, the word so far ends in ``popped[node]`` finished pieces and matching goes on at
    ``fail[node]`` (-1: the word cannot be spelled). ``start`` begins a word and ``rest``
    continues it after a finished piece.
    """

    child: dict[int, int]
    fail: list[int]
    popped: list[int]
    start: int
    rest: int

    def count(self, word: bytes) -> int:
        """Pieces in the greedy longest-match spelling; 1 (unknown) if there is none."""
        child, fail, popped = self.child, self.fail, self.popped
        node, pieces = self.start, 0
        for byte in word:
            while (step := child.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    return 1
                pieces += popped[node]
                node = fail[node]
            node = step
        while node != self.rest:
            if fail[node] < 0:
                return 1
            pieces += popped[node]
            node = fail[node]
        return pieces


def build_automaton(pieces: list[bytes], continuation: bytes = b"") -> Automaton:
    """The automaton of a vocabulary.

    ``continuation`` marks pieces that stand inside a word (such as ``##``). Without a mark
    every piece may stand anywhere, as in byte-level vocabularies that spell a word with
    its leading space.
    """
    if len(pieces) > MAX_PIECES:
        raise ValueError(f"{len(pieces)} pieces; at most {MAX_PIECES} can be broadcast")
    start, rest = 0, 1 if continuation else 0
    child: dict[int, int] = {}
    below: list[list[tuple[int, int]]] = [[] for _ in range(rest + 1)]
    ends = [False] * len(below)
    for piece in pieces:
        inside = bool(continuation) and piece.startswith(continuation)
        node = rest if inside else start
        for byte in piece[len(continuation) if inside else 0 :]:
            key = node << 8 | byte
            if key not in child:
                child[key] = len(below)
                below[node].append((byte, len(below)))
                below.append([])
                ends.append(False)
            node = child[key]
        ends[node] = True
    fail, popped = [-1] * len(below), [0] * len(below)
    queue = deque(dict.fromkeys([start, rest]))
    while queue:
        parent = queue.popleft()
        for byte, node in below[parent]:
            queue.append(node)
            if ends[node]:
                fail[node], popped[node] = rest, 1
                continue
            back, done = fail[parent], popped[parent]
            while back >= 0 and (back << 8 | byte) not in child:
                done += popped[back]
                back = fail[back]
            if back >= 0:
                fail[node], popped[node] = child[back << 8 | byte], done
    return Automaton(child, fail, popped, start, rest)


def read_ranked_pieces(path: str) -> list[bytes]:
    """Pieces of a vocabulary file with a base64 piece and its rank on each line."""
    return [base64.b64decode(line.split()[0]) for line in Path(path).read_bytes().splitlines() if line.strip()]


def count_tokens(
    docs: DataFrame,
    automaton: Automaton,
    text_col: str = "text",
    keep: list[str] | None = None,
    word_start: bytes = b" ",
) -> DataFrame:
    """Add ``n_words`` and ``n_tokens``, the greedy word pieces of each whole text.

    Words stand between ASCII white space and are spelled with ``word_start`` before them;
    the white space itself makes no tokens. A null or empty text has none. Repeated rows
    count alike; an input column named like an added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(automaton))

    def make():
        count = Automaton(**shared.value).count
        memo: dict[bytes, int] = {}

        def one(text: str | None) -> tuple[int, int]:
            words = split_words(text)
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for word in set(words).difference(memo):
                memo[word] = count(word_start + word)
            return len(words), sum(map(memo.__getitem__, words))

        return lambda texts: dict(zip(("n_words", "n_tokens"), zip(*map(one, texts))))

    return with_text_columns(docs, text_col, "n_words long, n_tokens long", make, keep)
