"""Byte-level BPE tokenization using dynamic programming over prefixes instead of iterative merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that
BPE encodes the pair's bytes as those same two tokens (Berglund and van der Merwe, 2023). Each prefix of
a text therefore has a unique last token: the one that ends there and is compatible with the last token of
the preceding prefix. An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and
the token ids are recovered by backtracking through the last tokens.
"""

import json
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from remitlake.llm.batches import (
    Batches,
    map_batches,
    pack,
    slice_batches,
    unpack_column,
)
from remitlake.llm.frames import repartition_if_small, to_valid_utf8
from remitlake.llm.word_cache import (
    WordCache,
    flat_ids,
    id_column,
    id_type,
    is_one_word,
    read_tokenizer,
)

# Byte-level pre-tokenization pattern. Merges never cross the boundaries between the resulting pieces.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_MERGE_RANK = 1 << 30
# A prime larger than any token id, so that both tokens of a pair affect the low bits of its cache key.
_PAIR_BASE = 1_000_000_007
_MAX_CACHED_PAIRS = 160_000


def byte_alphabet() -> dict[int, int]:
    """Map each byte to its vocabulary code point: itself if visible, otherwise the next unused one from 256."""
    unused_code_points = count(256)
    return {
        byte: (
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    }


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the full `text` of each `doc_id` into `ids` and `n_tokens`, matching the tokenizers library.

    `tokenizer_path` is the JSON file of a byte-level BPE tokenizer. No special tokens are added, but any that
    appear literally in a text map to their id. `packed` returns the ids as little-endian 32-bit integers in a
    binary column, which is cheaper to transfer. `with_decoded` adds the decoded text as `decoded`.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Each input row produces one output
    row, including duplicates and rows with a null id, so empty input returns no rows. Other columns are ignored.
    """
    texts = repartition_if_small(
        documents.select(
            F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
        )
    )
    schema = f"doc_id long, n_tokens long, ids {id_type(packed)}" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(
        texts,
        partial(
            _encode,
            _broadcast_tokenizer(documents, tokenizer_path),
            packed,
            with_decoded,
        ),
        schema,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed or unpacked `ids` of each `doc_id` into `text`, keeping special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_ids = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(
        token_ids,
        partial(_decode, _broadcast_tokenizer(encoded, tokenizer_path)),
        "doc_id long, text string",
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    definition = read_tokenizer(tokenizer_path)
    _require_byte_level(json.loads(definition))
    return df.sparkSession.sparkContext.broadcast(definition)


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config.get("normalizer"))
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or not all(is_one_word(token["content"]) for token in added_tokens)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _encode(
    definition: Broadcast, packed: bool, with_decoded: bool, batches: Batches
) -> Batches:
    codec = load_codec(definition.value)
    for batch in slice_batches(batches):
        ids, offsets = codec.words.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": id_column(ids, offsets, packed),
        }
        if with_decoded:
            columns["decoded"] = codec.decode(ids, offsets)
        yield pa.record_batch(columns)


def _decode(definition: Broadcast, batches: Batches) -> Batches:
    codec = load_codec(definition.value)
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(*flat_ids(batch["ids"]))}
        )


class _TokenPairCache(dict):
    """Bounded cache of predicate results for token pairs, keyed by the pair packed into one integer."""

    def __init__(self, predicate: Callable[[int, int], bool]) -> None:
        super().__init__()
        self._test = predicate

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair_key] = result = self._test(*divmod(pair_key, _PAIR_BASE))
        return result


class Codec:
    """Encoder and decoder for one vocabulary. Bytes are represented as Latin-1 strings for the automaton."""

    def __init__(self, config: dict) -> None:
        vocabulary = config["model"]["vocab"]
        self._to_bytes = {
            code_point: byte for byte, code_point in byte_alphabet().items()
        }
        token_strings = {
            token: name.translate(self._to_bytes) for name, token in vocabulary.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }

        # Map each token that BPE can produce to the (rank, left token, right token) of the merge that creates it.
        self._origins = {
            token: (-1, token, token)
            for token, content in token_strings.items()
            if len(content) == 1
        }
        if len(self._origins) != 256:
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if (
                pair[0] in self._origins
                and pair[1] in self._origins
                and self._stay_apart(*pair, until=rank)
            ):
                self._origins[vocabulary[left + right]] = (rank, *pair)

        self._suffixes = ahocorasick.Automaton()
        for token in self._origins:
            self._suffixes.add_word(
                token_strings[token], (token, len(token_strings[token]))
            )
        self._suffixes.make_automaton()
        self._compatible = _TokenPairCache(self._stay_apart)

        self._specials = {
            added_token["content"]: added_token["id"]
            for added_token in config.get("added_tokens", [])
        }
        longest_first = map(regex.escape, sorted(self._specials, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.words = WordCache(self._encode_word)

        token_bytes = {
            token: content.encode("latin-1") for token, content in token_strings.items()
        }
        token_bytes |= {
            token: content.encode() for content, token in self._specials.items()
        }
        self._contents = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
            pa.large_binary(),
        )

    def _stay_apart(self, left: int, right: int, until: int = _NO_MERGE_RANK) -> bool:
        """Check that merges ranked below `until` encode the pair's bytes as these two tokens, never merging across them.

        Undoes the merges that produced the two tokens, latest first. At each step, the tokens on either side of
        the boundary must not have a merge that would have applied earlier. Rank ties go to the leftmost merge.
        """
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= until:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                until, left = left_rank, left_suffix
            elif right_rank >= 0:
                until, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode_piece(self, piece: str) -> list[int]:
        """Encode the bytes of one pre-tokenized piece as token ids in linear time."""
        compatible = self._compatible
        last_tokens = [None] * len(piece)
        for end, match in self._suffixes.iter(piece):
            if last_tokens[end] is None:
                token, length = match
                if (
                    length > end
                    or compatible[last_tokens[end - length][0] * _PAIR_BASE + token]
                ):
                    last_tokens[end] = match

        ids, end = [], len(piece) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or text.strip().isprintable():
            return [
                piece.encode().decode("latin-1")
                for piece in _PRETOKENIZE_PATTERN.findall(text)
            ]
        # Fall back to the tokenizers library: its Unicode tables decide whether a newly assigned character is a letter.
        pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [piece.translate(self._to_bytes) for piece, _ in pre_tokens]

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                ids.append(self._specials[part])
            else:
                for piece in self._pieces(part):
                    ids += self.encode_piece(piece)
        return array("I", ids).tobytes()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of `ids` between consecutive `offsets` into a string."""
        data, byte_offsets = unpack_column(
            self._contents.take(np.minimum(ids, len(self._contents) - 1)), np.uint8
        )
        texts = pack(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


@lru_cache(maxsize=1)
def load_codec(definition: str) -> Codec:
    """Build a codec from a tokenizer's JSON definition. Each Python worker caches it across tasks."""
    return Codec(json.loads(definition))
