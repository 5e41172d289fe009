"""Encode text to token IDs using a ``tokenizers`` file.

Encoding dominates the cost of packing a corpus. For plain byte-level BPE, ``tiktoken`` produces the same IDs several
times faster, so it is used with the file's vocabulary. Other tokenizers and edge cases fall back to ``tokenizers``.
"""

import json
import os
from contextlib import suppress
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from dictdock.llm.token_counts import SPLIT_PATTERN

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")


class TokenEncoder:
    """Encodes full texts without adding special tokens. Broadcast it so each worker builds its tables only once."""

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        self._ranks = _extract_byte_ranks(config)
        self._added = [token["content"] for token in config.get("added_tokens", ())]
        self._fast = self._general = None

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs for ``text``. Special token strings map to their special token IDs."""
        if self._ranks and not any(token in text for token in self._added):
            self._fast = self._fast or tiktoken.Encoding(
                "texts",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            # tiktoken's regex engine fails on a run of a million similar characters.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, disallowed_special=()).astype(
                    ID_TYPE, copy=False
                )
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order. Return ``None`` for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    ):
        return None
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
