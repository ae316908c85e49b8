"""Byte-level BPE token ids from a rank file, and where a text may be cut safely."""

from __future__ import annotations

import base64
from functools import lru_cache

import regex
import tiktoken

# The vocabulary's own split pattern. Quantifiers that can't give back what
# they took keep very long runs of one kind linear.
PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


END_OF_TEXT = "<|endoftext|>"

# Between two characters that no pre-token and no end-of-text mark can span, whatever
# surrounds them: a run of letters or digits ends, or white space follows a sign.
_APART = regex.compile(r"(?<=\p{L})[^\p{L}|]|(?<=\p{N})[^\p{N}|]|(?<=[^\s\p{L}\p{N}])[ \t\r\n]")


def safe_cut(text: str, at: int) -> int:
    """The first place from ``at`` on where both sides can be encoded alone; else the text's end."""
    found = _APART.search(text, at)
    return found.start() if found else len(text)


def cuts_safely(before: str, after: str) -> bool:
    """Whether two characters may be encoded apart."""
    return _APART.match(before + after, 1) is not None


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a base64 token and its id per line.

    The end-of-text mark, the vocabulary's only special token, has the id after the last
    rank; where a text spells it out, it is that one id.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def vocabulary(path: str) -> bytes:
    """A rank file's content, to travel with a job to executors that lack the file."""
    with open(path, "rb") as file:
        return file.read()
