"""A pretrained byte-level BPE vocabulary that is pickled and sent to executors with each task."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Special tokens get the first free ids, in this order. Input text never encodes to those ids.
END_OF_TEXT = "<|endoftext|>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SPECIAL_TOKENS = (END_OF_TEXT, TURN_START, TURN_END)

_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary backed by a rank file, with one Base64 token and its id per line."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local rank file, defaulting to `DEFAULT_FILE` in the TOKENIZER_DIR directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a rank file, or set TOKENIZER_DIR to where {DEFAULT_FILE} is"
            )
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, treating special tokens as ordinary text.

        Words or whitespace runs that are thousands of characters long are encoded in chunks.
        Encoding them whole would take quadratic time or overflow the regex engine's stack.
        """
        chunk_ends = range(_CHUNK_SIZE, len(text), _CHUNK_SIZE)
        split_points = [
            end
            for end in chunk_ends
            if len(text[end - _CHUNK_SIZE : end].split(maxsplit=1)) < 2
        ]
        token_ids: list[int] = []
        for start, end in pairwise([0, *split_points, len(text)]):
            token_ids += self._encoding.encode_ordinary(text[start:end])
        return token_ids

    def decode(self, token_ids: list[int]) -> str:
        """Decode token ids to text, rendering reserved ids as their special tokens."""
        return self._encoding.decode(token_ids)

    def reserved_id(self, special_token: str) -> int:
        """Return the id reserved for one of the `SPECIAL_TOKENS`."""
        return self._encoding.encode_single_token(special_token)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        first_free_id = max(ranks.values()) + 1
        special_token_ids = {
            token: first_free_id + i for i, token in enumerate(SPECIAL_TOKENS)
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_token_ids,
        )

    def __reduce__(self):
        return type(self), (self.ranks,)
