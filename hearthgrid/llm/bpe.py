"""Byte-pair encoding (BPE) and decoding that splits words at unmergeable byte boundaries.

A merge cannot span two bytes that are never adjacent in any vocabulary token. Words are split at
these boundaries, the fragments are encoded independently, and their token IDs are concatenated.
Fragments are deduplicated within each batch before merging, and no shuffle is required.

Token IDs are stored as one binary value per text, packed as little-endian uint32.
"""

import heapq
import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from hearthgrid.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    slice_batches,
)
from hearthgrid.llm.frames import select_doc_text
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
# Supported split patterns: the byte-level default, and one that drops whitespace.
LEADING_SPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_SPACE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin-1 subsets of the Unicode letter and number classes.
LATIN_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼½¾"}
# The only supported normalizer sequence: NFC, collapse whitespace, lowercase.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# End-of-word sentinel. This byte never occurs in valid UTF-8.
WORD_END = 0xFF
# Maximum fragment length for vectorized merging. Longer fragments are merged one by one via a heap.
MATRIX_WIDTH = 32
ENCODE_BATCH_BYTES = 8 << 20
DECODE_BATCH_BYTES = 1 << 20


def _byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


def _gather_ids(ids: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Look up token IDs by dictionary index and concatenate them between consecutive offsets."""
    data, byte_offsets = to_byte_buffers(ids.take(indices))
    return to_binary_array(data, byte_offsets[offsets])


class PreTokenizer:
    """Normalizes text and splits it into words according to a tokenizer config."""

    def __init__(self, spec: dict):
        *splits, byte_level = spec["pre_tokenizer"].get(
            "pretokenizers", [spec["pre_tokenizer"]]
        )
        patterns = [split["pattern"].get("Regex") for split in splits]
        patterns += [LEADING_SPACE_WORD_PATTERN] * byte_level.get("use_regex", False)
        self.folds = spec["normalizer"] is not None
        pattern = NO_SPACE_WORD_PATTERN if self.folds else LEADING_SPACE_WORD_PATTERN
        if (
            byte_level["type"] != "ByteLevel"
            or byte_level["add_prefix_space"]
            or patterns != [pattern]
            or (
                self.folds
                and spec["normalizer"].get("normalizers") != LOWERCASE_NORMALIZERS
            )
        ):
            raise ValueError(
                "The tokenizer's normalizer or pre-tokenizer is not supported."
            )
        latin_regex = pattern
        for char_class, chars in LATIN_CLASSES.items():
            latin_regex = latin_regex.replace(f"{char_class}+", f"[{chars}]+").replace(
                char_class, chars
            )
        self.latin_pattern = re.compile(latin_regex)
        self.split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.fold = normalizers.Sequence(
            [
                normalizers.NFC(),
                normalizers.Replace(Regex(r"\s+"), " "),
                normalizers.Lowercase(),
            ]
        )
        self.specials = sorted(
            (t["content"] for t in spec["added_tokens"]), key=len, reverse=True
        )
        special_regex = "|".join(map(re.escape, self.specials)) or r"[^\s\S]"
        self.special = re.compile(f"({special_regex})")
        self.unusual = rf"[^\n\x20-\x7e\xa1-\xff]|{special_regex}"

    def words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat word array and per-chunk offsets. Each special token is a separate word."""
        fallback_mask = pc.match_substring_regex(chunks, self.unusual)
        if self.folds:
            chunks = pc.if_else(fallback_mask, chunks, pc.utf8_lower(chunks))
        words = []
        offsets = [0]
        split_latin = self.latin_pattern.findall
        for chunk, use_fallback in zip(
            np.asarray(chunks).tolist(), np.asarray(fallback_mask).tolist()
        ):
            words += self._any_words(chunk) if use_fallback else split_latin(chunk)
            offsets.append(len(words))
        return pa.array(words, pa.large_string()), np.array(offsets)

    def _any_words(self, chunk: str) -> list[str]:
        """Split using the `tokenizers` Unicode tables, since versions differ beyond Latin-1."""
        words = []
        for index, part in enumerate(self.special.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                part = self.fold.normalize_str(part) if self.folds else part
                words += [word for word, _ in self.split.pre_tokenize_str(part)]
        return words


class MergeTable:
    """Ranked BPE merge rules. The lowest rank applies first, with ties broken left to right."""

    def __init__(self, pairs: list, vocab: dict[str, int]):
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in pairs]
        self.pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.results = np.array([vocab[a + b] for a, b in pairs], ID_TYPE)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs with no rule wrap from -1 to the uint32 maximum."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Merge each fragment's single-byte IDs into token IDs. Modifies `symbols` in place."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        output_mask = np.zeros(len(symbols), bool)
        merge_short = self._merge_short
        merge_long = self._merge_long
        for positions, ids in chain(
            merge_short(symbols, starts, lengths), merge_long(symbols, starts, lengths)
        ):
            symbols[positions], output_mask[positions] = ids, True
        return to_binary_array(
            symbols[output_mask], lengths_to_offsets(output_mask)[offsets]
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Merge equal-length fragments as a matrix, shrinking each row by one merge per pass."""
        row_starts = np.empty(0, np.int64)
        rows = np.empty((0, MATRIX_WIDTH), ID_TYPE)
        ranks = np.empty((0, MATRIX_WIDTH - 1), np.uint32)
        for width in range(MATRIX_WIDTH, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            new_rows = symbols[new_starts[:, None] + columns]
            row_starts = np.concatenate([row_starts, new_starts])
            rows = np.concatenate([rows, new_rows])
            if width == 1:
                yield row_starts[:, None], rows
                return
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks < len(self.results)
            yield row_starts[~can_merge, None] + columns, rows[~can_merge]
            row_starts = row_starts[can_merge]
            rows = rows[can_merge]
            ranks = ranks[can_merge]
            merge_pos = merge_pos[can_merge]
            prefix_mask = columns[:-1] < merge_pos[:, None]
            rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows[np.arange(len(merge_pos)), merge_pos] = self.results[
                min_ranks[can_merge]
            ]
            for pos in (merge_pos - 1, merge_pos):
                row_idx = np.flatnonzero((pos >= 0) & (pos < width - 2))
                ranks[row_idx, pos[row_idx]] = self._ranks(
                    rows[row_idx, pos[row_idx]], rows[row_idx, pos[row_idx] + 1]
                )

    def _merge_long(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Merge long fragments using a linked list and a candidate heap: O(n log n) for n bytes."""
        is_long = lengths > MATRIX_WIDTH
        rank_by_pair = (
            {key: rank for rank, key in enumerate(self.pairs.tolist())}
            if is_long.any()
            else {}
        )
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            ids = [*symbols[start : start + length].tolist(), -1]
            prev_pos, next_pos = list(range(-1, length)), [
                *range(1, length + 1),
                length,
            ]

            def get_rank(pos: int) -> int | None:
                return rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

            heap = sorted(
                (rank, pos)
                for pos in range(length)
                if (rank := get_rank(pos)) is not None
            )
            while heap:
                rank, pos = heapq.heappop(heap)
                if get_rank(pos) == rank:
                    removed_pos = next_pos[pos]
                    ids[pos], ids[removed_pos] = int(self.results[rank]), -1
                    next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                        next_pos[removed_pos],
                        pos,
                    )
                    for changed_pos in (prev_pos[pos], pos):
                        if (rank := get_rank(changed_pos)) is not None:
                            heapq.heappush(heap, (rank, changed_pos))
            merged = [symbol for symbol in ids if symbol >= 0]
            yield slice(start, start + len(merged)), merged


class BytePairCodec:
    """A byte-level BPE codec, loaded on the driver from a `tokenizers` JSON file.

    Its lookup tables are serialized with the tasks, so executors do not need the file.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, alphabet = spec["model"], _byte_alphabet()
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain byte-level BPE models are supported.")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.splitter = PreTokenizer(spec)
        self.merges = MergeTable(model["merges"], vocab)
        self.special_ids = np.array(
            [added_tokens[token] for token in self.splitter.specials], ID_TYPE
        )
        self.inner_ids = np.array([vocab[c] for c in alphabet], ID_TYPE)
        self.final_ids = np.array([vocab[c + suffix] for c in alphabet], ID_TYPE)

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token: token.removesuffix(suffix).translate(char_to_byte).encode("latin-1")
            for token in vocab.keys() - added_tokens.keys()
        }
        vocab_bytes = np.frombuffer(
            bytes([WORD_END]).join(token_bytes.values()), np.uint8
        )
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[vocab_bytes[:-1], vocab_bytes[1:]] = True
        self.joinable[:, WORD_END], self.joinable[WORD_END] = True, False

        # With no decoder configured, a tokenizer outputs its raw tokens separated by spaces.
        decode_map, self.separator = (
            (token_bytes, b"") if spec["decoder"] else ({}, b" ")
        )
        bytes_by_id = {
            i: decode_map.get(token) or token.encode()
            for token, i in (vocab | added_tokens).items()
        }
        self.tokens = pa.array(
            [bytes_by_id.get(i) for i in range(max(bytes_by_id) + 1)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token IDs, chunking at spaces next to a visible ASCII character."""
        data, offsets = to_byte_buffers(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary.cast(pa.large_string()))
        return _gather_ids(ids, chunks.indices, np.searchsorted(boundaries, offsets))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words, offsets = self.splitter.words(chunks)
        special_tokens = pa.array(self.splitter.specials, pa.large_string())
        words = pa.concat_arrays([special_tokens, words]).dictionary_encode()
        n_special = len(special_tokens)
        special_ids = to_binary_array(self.special_ids, np.arange(n_special + 1))
        ids = pa.concat_arrays(
            [special_ids, self._encode_words(words.dictionary[n_special:])]
        )
        return _gather_ids(ids, words.indices[n_special:], offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        data = np.insert(data, offsets[1:], WORD_END)
        offsets = offsets + np.arange(len(offsets))
        boundaries = self.forced_cuts(data)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary)
        return _gather_ids(ids, fragments.indices, np.searchsorted(boundaries, offsets))

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token can span, including the start and end of `data`."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        return np.flatnonzero(is_boundary)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(fragments)
        symbols = self.inner_ids[data]
        is_content = data != WORD_END
        last_byte_pos = np.flatnonzero(~is_content) - 1
        symbols[last_byte_pos] = self.final_ids[data[last_byte_pos]]
        return self.merges.apply(
            symbols[is_content], lengths_to_offsets(is_content)[offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ID sequences to text. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        batches = slice_batches(
            [pa.record_batch({"ids": ids.fill_null(b"")})], "ids", DECODE_BATCH_BYTES
        )
        return pa.chunked_array(
            [self._decode(batch["ids"]) for batch in batches], pa.string()
        ).combine_chunks()

    def _decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(ids)
        flat_ids = data.view(ID_TYPE)
        tokens = self.tokens.take(pa.array(flat_ids, mask=flat_ids >= len(self.tokens)))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = pa.LargeListArray.from_arrays(
            valid_offsets[offsets // flat_ids.itemsize], tokens.drop_null()
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(self.separator, pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`, matching the `tokenizers` library.

    Special tokens are not added, but any that appear in the text map to their IDs. Null or empty
    text yields no IDs, and there is no truncation or padding. Duplicate rows are preserved, and
    empty input returns an empty DataFrame. `round_trip` adds the decoded `text` column, avoiding
    the second Python worker that a separate `decode` call would need.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", ENCODE_BATCH_BYTES):
            ids = codec.encode(batch["text"])
            token_counts = pc.divide(pc.binary_length(ids), ID_TYPE.itemsize)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "ids": ids.cast(pa.binary()),
            }
            yield pa.record_batch(
                columns | ({"text": codec.decode(ids)} if round_trip else {})
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", text string" if round_trip else ""
    )
    return select_doc_text(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace `text` by decoding `ids`. Null or empty `ids` decode to an empty string."""

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_df.withColumn("text", decode_ids("ids"))
