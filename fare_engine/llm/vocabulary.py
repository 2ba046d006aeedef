"""Byte-level BPE vocabularies and pre-tokenization, which splits text into independently encoded pieces."""

import base64
import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from fare_engine.llm.batches import lengths_to_offsets, iter_slices, to_list_array
from fare_engine.llm.spans import WHITESPACE, byte_class, look_up, flatten_text_bytes

# Bytes that map to their own code point in a vocabulary; the rest map to consecutive code points from 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHARACTER = {byte: byte for byte in _VISIBLE_BYTES} | {
    byte: 256 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

_IS_WHITESPACE = byte_class(WHITESPACE)
_IS_LETTER = byte_class(string.ascii_letters.encode())
# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_START_WHITESPACE = byte_class(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_BYTES_PER_CALL = 8192


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def find_pre_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level split regex is guaranteed to start a match, plus all text boundaries.

    Boundaries fall after an ASCII letter followed by an ASCII non-letter, before the last whitespace character of
    a run, and after that character unless it is a space, which belongs to the next word. Boundaries that need
    Unicode tables are left to the tokenizer, so a piece may contain several pre-tokens but never a partial one.
    """
    is_letter = look_up(_IS_LETTER, data)
    ends_whitespace = (
        look_up(_IS_WHITESPACE, data)[:-1] & ~look_up(_MAY_START_WHITESPACE, data)[1:]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    ends_whitespace &= ~is_boundary[1:-1]
    is_boundary[:-2] |= ends_whitespace
    is_boundary[1:-1] |= ends_whitespace & (data[:-1] != ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A byte-level BPE tokenizer that is pickled as its JSON definition and built once per worker."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self):
        return Vocabulary, (self.definition,)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file or a ``tokenizers`` JSON file. Executors do not need access to the path."""
        content = Path(path).read_text(encoding="utf-8")
        if path.endswith(".tiktoken"):
            entries = map(str.split, filter(None, content.splitlines()))
            return cls(
                _build_tokenizer_from_ranks(
                    {base64.b64decode(token): int(rank) for token, rank in entries}
                ).to_str()
            )
        definition = json.loads(content) | {"truncation": None, "padding": None}
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or definition.get("normalizer")
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that takes its texts unchanged"
            )
        return cls(json.dumps(definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``."""
        return Tokenizer.from_str(self.definition)

    @cached_property
    def special_strings(self) -> dict[int, str]:
        """Added tokens by id. The tokenizer extracts these from a text before pre-tokenizing the rest."""
        return {
            token_id: token.content
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        """The bytes of each token, decoded with ``CHARACTER_TO_BYTE`` and indexed by id. Unused ids are null."""
        tokens = self.tokenizer.get_vocab(with_added_tokens=False).items()
        bytes_by_id = {
            token_id: token.translate(CHARACTER_TO_BYTE).encode("latin-1", "replace")
            for token, token_id in tokens
        }
        bytes_by_id |= {
            token_id: special_token.encode()
            for token_id, special_token in self.special_strings.items()
        }
        return pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
        )

    @cached_property
    def token_lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.token_bytes).fill_null(0).to_numpy()

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 piece as token ids. Tokenizer calls are batched, and their output is split by byte length."""
        ids = []
        for batch in iter_slices(pieces.cast(pa.large_string()), _BYTES_PER_CALL):
            words = batch.to_numpy(zero_copy_only=False).tolist()
            ids += self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(ids, np.int32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_lengths[ids]),
                flatten_text_bytes(pieces)[1],
            ),
        )


def _build_tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that, as rank files imply, merges any two tokens whose concatenation is also a token."""
    vocab = {
        token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(vocab, key=vocab.get)
        for split_index in range(1, len(token))
        if token[:split_index] in vocab and token[split_index:] in vocab
    ]
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer
