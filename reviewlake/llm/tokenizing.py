"""Tokenizers for Arrow-batched functions, with the ids of words seen before remembered.

Public byte-pair tokenizers split a text into pieces first and merge inside a piece only.  No
piece goes on past a space, so a text's tokens are those of its space-separated parts.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

REMEMBERED_PARTS = 1_000_000
#: How byte-level vocabularies of this family split a text before merging.
BYTE_LEVEL_PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: White space after a space: a split there could part a run that is one piece.
_RUNS = re.compile(r" \s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LINE_ENDS = str.maketrans("\n", " ")


def count_batch(path: str) -> Callable[[Iterable[str]], list[int]]:
    """A function from texts to their token counts, by the library that the file is for.

    ``.json`` files give no begin, end or added special tokens; special strings inside texts are
    handled as is that library's default.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(list(texts), num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(e) for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
    ]


def byte_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def spaced_parts(text: str) -> list[str]:
    """The parts of a text between single spaces; runs of white space stay inside a part.

    Under byte-pair vocabularies whose tokens hold white space only at their start or alone, the
    tokens of a space and the text are those of a space and each part.
    """
    if text[:1] == " " or text[-1:] == " " or _RUNS.search(text):
        return _SINGLE_SPACE.split(text)
    return text.split(" ")


class PartCounts:
    """Token counts of texts under a tokenizer that drops white space.

    Counts are kept for the parts between spaces and line ends, ``REMEMBERED_PARTS`` at most.
    """

    def __init__(self, count: Callable[[Iterable[str]], list[int]]):
        self.count = count
        self.known: dict[str, int] = {}

    def __call__(self, texts: Iterable[str]) -> list[int]:
        totals = []
        for text in texts:
            parts = text.translate(_LINE_ENDS).split(" ")
            new = list(set(parts).difference(self.known))
            if new:
                if len(self.known) + len(new) > REMEMBERED_PARTS:
                    self.known.clear()
                    new = list(set(parts))
                self.known.update(zip(new, self.count(new)))
            totals.append(sum(map(self.known.__getitem__, parts)))
        return totals


class ByteLevelIds:
    """Token ids of texts under a ``.tiktoken`` rank file, as 16-bit values."""

    def __init__(self, path: str):
        import tiktoken

        ranks = byte_ranks(path)
        if max(ranks.values()) >= 2**16 - 1:
            raise ValueError("the vocabulary needs more than 16 bits an id")
        self.end_of_text = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={}
        )
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        if _RUNS.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        known = self.known
        if len(known) > REMEMBERED_PARTS:
            known.clear()
        ids = [self._encode(first)]
        for part in rest:
            found = known.get(part)
            if found is None:
                found = known[part] = self._encode(" " + part)
            ids.append(found)
        return b"".join(ids)


@lru_cache(maxsize=1)
def part_counts(path: str) -> PartCounts:
    """The worker process's own counts for a tokenizer, kept from task to task."""
    return PartCounts(count_batch(path))


@lru_cache(maxsize=1)
def byte_level_ids(path: str) -> ByteLevelIds:
    """The worker process's own ids for a rank file, kept from task to task."""
    return ByteLevelIds(path)
