"""Byte-level BPE encoding and decoding, as column functions that need no shuffle.

Each chunk of texts is pre-tokenized into words, and only distinct words go through ``merge_tree``.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from shelfmill.llm.arrays import apply_in_chunks, to_binary_array, to_byte_view
from shelfmill.llm.merge_tree import MergeTable
from shelfmill.llm.pretokenize import WordSplitter


class BytePairTokenizer:
    """A pretrained byte-level BPE tokenizer, defined in the ``tokenizers`` JSON format."""

    def __init__(self, config: dict) -> None:
        _validate_byte_level_tokenizer(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merges = MergeTable(
            [(vocabulary[left], vocabulary[right]) for left, right in pairs],
            [vocabulary[left + right] for left, right in pairs],
        )
        self._splitter = WordSplitter()

        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = re.compile(b"|".join(longest_first) or b"(?!)")
        self._added_words = pa.array(list(added_tokens), pa.large_binary())
        self._added_ids = pa.array(
            [n.to_bytes(4, "little") for n in added_tokens.values()], pa.large_binary()
        )

        char_to_byte = {
            character: byte for byte, character in enumerate(_build_byte_alphabet())
        }
        self._byte_ids = np.array([vocabulary[character] for character in char_to_byte])
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in added_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        # The last entry is an empty sentinel that all unknown ids map to.
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "BytePairTokenizer":
        """Load a tokenizer file on the driver. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as an array of token ids, empty for null or empty text.

        No special tokens are added, but any that appear in the text map to their own ids. Rows
        are encoded independently, so duplicate rows and other columns do not affect the result.
        """
        return apply_in_chunks(
            self._encode_to_lists, make_valid_utf8(text), "array<int>"
        )

    def encode_packed(self, text: Column | str) -> Column:
        """Like ``encode``, but pack the ids as little-endian 32-bit ints for training shards."""
        return apply_in_chunks(self._encode_to_bytes, make_valid_utf8(text), "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids, or packed ids, to text.

        Null input decodes to an empty string. Null and unknown ids are skipped, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        return apply_in_chunks(self._decode, ids, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's packed ``ids`` and the text ``decoded`` from them.

        Encoding and decoding as separate columns would require two Python workers per task.
        """

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_to_bytes(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return apply_in_chunks(
            encode_decode, make_valid_utf8(text), "ids binary, decoded string"
        )

    def _encode_to_lists(self, texts: pa.Array) -> pa.Array:
        packed, offsets = to_byte_view(self._encode_to_bytes(texts))
        return pa.ListArray.from_arrays(offsets // 4, packed.view("<i4"))

    def _encode_to_bytes(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_view(texts)
        added_token_spans = (
            match.span()
            for text_span in pairwise(text_offsets.tolist())
            for match in self._added_pattern.finditer(data, *text_span)
        )
        word_offsets = self._splitter.word_bounds(data, text_offsets, added_token_spans)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed, offsets = to_byte_view(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            packed, offsets[word_offsets.searchsorted(text_offsets)]
        ).cast(pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = to_byte_view(words)
        ids, offsets = self._merges.apply(self._byte_ids[data], byte_offsets)
        added_token_ids = self._added_ids.take(pc.index_in(words, self._added_words))
        return pc.coalesce(
            added_token_ids, to_binary_array(ids.astype("<u4"), 4 * offsets)
        )

    def _decode(self, encoded: pa.Array) -> pa.Array:
        if isinstance(encoded, pa.ListArray):
            encoded = encoded.fill_null([])
            ids = encoded.flatten().fill_null(-1).to_numpy()
            offsets = encoded.offsets.to_numpy() - encoded.offsets[0].as_py()
        else:
            packed, byte_offsets = to_byte_view(encoded)
            if (byte_offsets % 4).any():
                raise ValueError("packed ids take four bytes each")
            ids = packed.view("<u4")
            offsets = byte_offsets // 4
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, token_offsets = to_byte_view(self._spellings.take(lookup_ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    placeholders = map(chr, range(0x100, 0x200))
    characters = map(chr, range(0x100))
    return [
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    ]


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    for token in config["added_tokens"]:
        if any(map(token.get, ("lstrip", "rstrip", "single_word"))):
            raise ValueError(
                f"the added token {token['content']!r} depends on its neighbours"
            )
