"""Byte-level BPE token ids of whole texts, as the vocabulary file ``byte_bpe_50k.json`` gives them."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

#: How the tokenizer splits text before merging; the first form handles runs of white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Equal to SPLIT on texts without two adjacent white-space characters, and faster: no lookahead.
SPLIT_SINGLE_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
END_OF_TEXT = "<|endoftext|>"
WIDE_SPACE = re.compile(r"\s\s")
#: White-space characters in a row that the fast encoder is not given.
LONG_RUN = 10_000
SPACES = re.compile(r"\s{2,}")


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the folder that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def token_ranks(folder: str) -> dict[bytes, int]:
    """The bytes of each token and its id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def plain_encoder(folder: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids that knows no special tokens: their strings are plain text.

    The rank file holds the same vocabulary as the JSON file and encodes several times faster, but its split pattern runs
    out of stack on very long runs of white space. Texts with such runs go through the JSON file."""
    import tiktoken
    from tokenizers import Tokenizer

    ranks = token_ranks(folder)
    make = lambda name, split: tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
    general, single = make("general", SPLIT).encode_ordinary, make("single", SPLIT_SINGLE_SPACES).encode_ordinary
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if not WIDE_SPACE.search(text):
            return single(text)
        if len(text) > LONG_RUN and any(run.end() - run.start() > LONG_RUN for run in SPACES.finditer(text)):
            return exact.encode(text, add_special_tokens=False).ids
        return general(text)

    return encode


@lru_cache(maxsize=4)
def encoder(folder: str) -> Callable[[str | None], list[int]]:
    """A function from a text to its token ids, without special tokens added; null gives none.

    Texts that spell out the end-of-text marker go through the JSON file, which gives the marker an id of its own."""
    from tokenizers import Tokenizer

    plain, marked = plain_encoder(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str | None) -> list[int]:
        if not text:
            return []
        return marked.encode(text, add_special_tokens=False).ids if END_OF_TEXT in text else plain(text)

    return encode
