"""Encode batches of text as token ids using the tokenizers library."""

import json
from array import array
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from remitlake.llm.batches import unpack_column
from remitlake.llm.bpe import byte_alphabet
from remitlake.llm.word_cache import TOKEN_ID_DTYPE, WordCache, is_one_word

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Normalizer and pre-tokenizer steps used by tokenizers that operate on lowercased words.
_LOWERCASE_WORD_PIPELINE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return an encoder that maps texts to flat ids and offsets, without truncating, padding or adding special tokens.

    Accepts any tokenizer JSON. Null text is treated as empty. If the tokenizer is known to encode each word
    independently, results are cached per distinct word.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_word_cache(json.loads(definition)):
        return _build_word_cache(tokenizer).encode
    return partial(_encode_whole_texts, tokenizer)


def _supports_word_cache(config: dict) -> bool:
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    added_tokens = config.get("added_tokens", [])
    return (
        normalizers + pre_tokenizers == _LOWERCASE_WORD_PIPELINE
        and all(
            is_one_word(token["content"]) and not token["content"].isalpha()
            for token in added_tokens
        )
        and not any(
            token["single_word"] or token["normalized"] for token in added_tokens
        )
    )


def _encode_packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _encode_whole_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return unpack_column(
        pa.array(
            [_encode_packed_ids(tokenizer, text or "") for text in texts.to_pylist()],
            pa.large_binary(),
        ),
        TOKEN_ID_DTYPE,
    )


def _build_word_cache(tokenizer: Tokenizer) -> WordCache:
    tokenize = tokenizer.model.tokenize
    alphabet = byte_alphabet()

    def encode_word(word: str) -> bytes:
        stripped = word.lstrip(" \n")
        if not (stripped.isalpha() and (stripped.isascii() or max(stripped) <= "\xff")):
            return _encode_packed_ids(tokenizer, word)
        # A run of Latin-1 letters is already in NFC and forms a single pre-token, so call the model directly.
        pre_token = stripped.lower()
        if not pre_token.isascii():
            pre_token = pre_token.encode().decode("latin-1").translate(alphabet)
        return array("I", [token.id for token in tokenize(pre_token)]).tobytes()

    return WordCache(encode_word)
