"""Vectorized byte-level BPE: apply the merges from a tokenizer file to a batch of texts within a task.

Each text is normalized and converted to one flat sequence of symbols. A symbol is a token id shifted left by one bit;
the low bit flags the end of a word, which merges never cross. Any slice of a sequence can be merged independently.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from riskloom.llm.batches import sizes_to_offsets, flatten_lists, unflatten_lists

WORD_TOKENIZER = "word_bpe_49k.json"
# Printable characters below the combining marks: unchanged by NFC and categorized the same in all Unicode versions.
_PLAIN_TEXT_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]*$"
# The standard lowercasing word tokenizer pipeline, which has a vectorized fast path for plain text.
_PLAIN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PLAIN_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PLAIN_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def get_tokenizer_path(directory: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a byte-level vocabulary: itself if printable, otherwise one from U+0100 up."""
    substitutes = iter(range(256, 512))
    return [
        chr(
            byte
            if 33 <= byte <= 126 or byte >= 161 and byte != 173
            else next(substitutes)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """Lookup tables from a ``tokenizers`` JSON file. The file is read once; tasks receive the tables (a few MB)."""

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in added_tokens}
        pipeline = (config["normalizer"] or {}).get("normalizers"), config[
            "pre_tokenizer"
        ].get("pretokenizers")
        # This pipeline drops whitespace and tokenizes the text on either side of it independently.
        self.splits_at_spaces = pipeline == (_PLAIN_NORMALIZERS, _PLAIN_PRE_TOKENIZERS)

        vocab = model["vocab"] | self._added
        suffix = model["end_of_word_suffix"] or ""
        self.size = max(vocab.values()) + 1
        self._bytes = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }
        self._inner = np.array(
            [vocab[character] << 1 for character in _bytes_to_unicode()], np.int32
        )
        self._final = np.array(
            [vocab[character + suffix] << 1 | 1 for character in _bytes_to_unicode()],
            np.int32,
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
            .reshape(-1, 3)
            .T
        )
        self._pairs = pd.Index(left * self.size + right)
        self._merged = merged.astype(np.int32) << 1
        self._spellings = _spellings(self.size, left, right, merged)

        self._joins_bytes = config["decoder"] is not None
        texts = [None] * self.size
        for token, token_id in vocab.items():
            texts[token_id] = (
                self._bytes_of(token)
                if self._joins_bytes and token not in self._added
                else token.encode()
            )
        self._texts = pa.array(texts, pa.binary())

    def spell(self, texts: pa.Array) -> pa.ListArray:
        """Convert each text to its unmerged byte-level symbols."""
        is_plain = np.zeros(len(texts), bool)
        if self.splits_at_spaces:
            is_plain |= pc.match_substring_regex(texts, _PLAIN_TEXT_PATTERN).to_numpy(
                zero_copy_only=False
            )
            for added_token in self._added:
                is_plain &= ~pc.match_substring(texts, added_token).to_numpy(
                    zero_copy_only=False
                )
        fallback_symbols = pa.array(
            map(self._spell_any, texts.filter(~is_plain).to_pylist()),
            pa.list_(pa.int32()),
        )
        symbols = pa.concat_arrays(
            [self._spell_plain(texts.filter(is_plain)), fallback_symbols]
        )
        return symbols.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def unmerge(self, sequences: pa.ListArray) -> pa.ListArray:
        """Expand the tokens of each sequence back into their byte-level symbols."""
        tokens, offsets = flatten_lists(sequences)
        symbols, token_offsets = flatten_lists(self._spellings.take(tokens >> 1))
        symbols = symbols << 1
        symbols[token_offsets[1:] - 1] |= tokens & 1
        return unflatten_lists(symbols, token_offsets[offsets])

    def merge(self, sequences: pa.ListArray) -> pa.ListArray:
        """Apply BPE merges to each sequence. Each iteration merges the best-ranked pair in every unfinished word."""
        symbols, offsets = flatten_lists(sequences)
        symbols = symbols.copy()
        no_merge = len(self._merged)
        is_last = (symbols & 1).astype(bool)
        keep_mask = np.ones(len(symbols), bool)
        is_last[offsets[offsets > 0] - 1] = True
        indices = np.arange(len(symbols))
        ranks = np.full(len(symbols), no_merge, np.int32)
        is_stale = ~is_last
        while len(indices):
            stale = np.flatnonzero(is_stale & ~is_last)
            pair_keys = (symbols[indices[stale]] >> 1).astype(np.int64) * self.size + (
                symbols[indices[stale + 1]] >> 1
            )
            pair_ranks = self._pairs.get_indexer(pair_keys)
            ranks[stale] = np.where(pair_ranks < 0, no_merge, pair_ranks)

            word_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = best_ranks != no_merge
            matches = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == best_ranks))
            )
            symbols[indices[matches]] = (
                self._merged[ranks[matches]] | symbols[indices[matches + 1]] & 1
            )
            is_last[matches], ranks[matches] = is_last[matches + 1], no_merge
            is_active[matches + 1] = keep_mask[indices[matches + 1]] = False

            is_stale = np.zeros(len(indices), bool)
            is_stale[matches] = is_stale[matches - 1] = True
            active = np.flatnonzero(is_active)
            indices = indices[active]
            ranks = ranks[active]
            is_last = is_last[active]
            is_stale = is_stale[active]
        return unflatten_lists(symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._texts.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if not self._joins_bytes:
            return pc.binary_join(unflatten_lists(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(unflatten_lists(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._bytes).encode("latin-1")

    def _spell_plain(self, texts: pa.Array) -> pa.ListArray:
        """Convert plain texts to symbols in bulk, via a buffer where spaces terminate words and newlines texts."""
        lines = "\n".join([*texts.to_numpy(zero_copy_only=False), ""]).lower()
        data = np.frombuffer(
            " ".join(regex.findall(f"\n|{_PLAIN_WORD_PATTERN}", lines)).encode(),
            np.uint8,
        )
        indices = np.flatnonzero(data > ord(" "))
        symbols = np.where(
            data[indices + 1] == ord(" "),
            self._final[data[indices]],
            self._inner[data[indices]],
        )
        return unflatten_lists(
            symbols,
            np.append(0, np.searchsorted(indices, np.flatnonzero(data == ord("\n")))),
        )

    def _spell_any(self, text: str) -> np.ndarray:
        """Convert arbitrary text to symbols using the tokenizer's own normalizer and pre-tokenizer."""
        added_patterns = [
            regex.escape(token)
            for token in sorted(self._added, key=len, reverse=True)
            if token in text
        ]
        chunks = []
        for segment in (
            regex.split(f"({'|'.join(added_patterns)})", text)
            if added_patterns
            else [text]
        ):
            if segment in self._added:
                chunks.append(np.array([self._added[segment] << 1 | 1], np.int32))
                continue
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            words = [
                word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            ]
            data = np.frombuffer(self._bytes_of("".join(words)), np.uint8)
            symbols = self._inner[data]
            word_ends = sizes_to_offsets([len(word) for word in words])[1:] - 1
            symbols[word_ends] = self._final[data[word_ends]]
            chunks.append(symbols)
        return np.concatenate(chunks)


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported += [
        flag for token in config["added_tokens"] for flag in flags if token[flag]
    ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses {', '.join(sorted(set(unsupported)))}, which is not supported"
        )


def _spellings(
    vocab_size: int, left: np.ndarray, right: np.ndarray, merged: np.ndarray
) -> pa.ListArray:
    """Return the single-byte token ids that make up each token."""
    merge_ranks = np.full(vocab_size, -1)
    merge_ranks[merged] = np.arange(len(merged))
    if (
        np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(merged))
    ).any():
        raise ValueError("Every merge must come after the merges that make its parts")
    byte_ids = [[token_id] for token_id in range(vocab_size)]
    for left_id, right_id, merged_id in zip(
        left.tolist(), right.tolist(), merged.tolist()
    ):
        byte_ids[merged_id] = byte_ids[left_id] + byte_ids[right_id]
    return pa.array(byte_ids, pa.list_(pa.int32()))


def _drop_overlapping_pairs(matches: np.ndarray) -> np.ndarray:
    """Keep every other match in a run of overlapping identical pairs, as in "aaaa", starting from the left."""
    is_run_start = np.diff(matches, prepend=-2) > 1
    return matches[(matches - np.maximum.accumulate(matches * is_run_start)) & 1 == 0]
