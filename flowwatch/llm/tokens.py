"""Token ids of whole texts under a byte-level BPE vocabulary.

The vocabulary is a file of base64 tokens and ranks; its path is given by the
caller and must be readable on every executor.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np

#: How byte-level BPE cuts a text into pre-tokens; no merge crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding(path: str):
    """The vocabulary at ``path``, read once in each Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit integers; special tokens are ordinary text."""
    return np.array(encoding(path).encode_ordinary(text or ""), "<u4")
