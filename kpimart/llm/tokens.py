"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

#: How the vocabulary's tokenizer splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file, read once per process; control strings in a text are ordinary text."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: pa.Array, path: str, end: int) -> Iterator[np.ndarray]:
    """The ids of each text, followed by the id that ends a document; a null text has only that one."""
    encode = encoding(path).encode_ordinary
    for text in texts:
        ids = encode(text.as_py() or "")
        ids.append(end)
        yield np.array(ids, np.uint32)
