"""Token ids of whole texts, by the byte-level BPE of 50,257 ids in a tokenizer folder."""

from __future__ import annotations

import base64
import os

import numpy as np

#: Strings that are one token wherever they occur in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
VOCABULARY = 50257

#: How the vocabulary cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Encodes texts one by one; made once for each task.

    The rank file is several times faster than the tokenizer file of the same vocabulary, but its splitting runs out of stack
    on about a million blanks in a row. Such a text is encoded with the tokenizer file, which gives the same ids.
    """

    def __init__(self, tokenizer_dir: str) -> None:
        import tiktoken

        self._file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self._whole = None

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """The ids of ``text`` and then ``end_id``, as little-endian unsigned 32-bit integers; null is an empty text."""
        try:
            ids = self._fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            if self._whole is None:
                from tokenizers import Tokenizer

                self._whole = Tokenizer.from_file(self._file)
            ids = np.array(self._whole.encode(text, add_special_tokens=False).ids)
        return np.append(ids, end_id).astype("<u4")
