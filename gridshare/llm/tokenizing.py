"""Tokenize text batches with the tokenizers library, encoding each distinct word only once if the vocabulary allows."""

import json
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridshare.llm.batches import to_list_array, chunk_text_ranges

# The normalizer and pre-tokenizer of word-level BPE vocabularies. They lowercase, drop whitespace and split letters
# from punctuation, so no token depends on anything outside its own word.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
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
        ],
    },
}
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_EMPTY_ID_LISTS = pa.array([], pa.list_(pa.uint32()))

# Maximum number of word pieces whose token ids an encoder caches (about 20 MB).
MAX_CACHE_SIZE = 500_000


class BatchEncoder:
    """Batch encoder that returns the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known = pa.array([], pa.string())
        self._known_ids = _EMPTY_ID_LISTS
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.is_word_level = all(
            config[name] == steps for name, steps in _WORD_LEVEL_STEPS.items()
        ) and all(
            token.startswith("<") and len(token.split()) == 1 for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text, treating null as empty."""
        texts = texts.fill_null("")
        if not self.is_word_level:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word's lowercased letters and trailing punctuation as separate pieces.

        Most words are Latin letters followed by optional punctuation, so many words share the same pieces.
        """
        parts = pc.extract_regex(
            words, "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
        )
        letters, punctuation = parts.flatten()
        pieces = pa.concat_arrays(
            [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]
        )
        dict_encoded = pieces.dictionary_encode()
        interleaved_indices = dict_encoded.indices.to_numpy().reshape(2, -1).T.ravel()
        ids_by_piece = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            interleaved_indices
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.to_numpy()[::2].copy(), ids_by_piece.values
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces in the cache, encoding only the cache misses."""
        indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_distinct(cache_misses)])
        if len(ids) <= MAX_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces, with a fast path for those that contain only lowercase letters.

        Preprocessing such a piece is just a per-character mapping, so it is translated and passed directly to the model.
        """
        is_lowercase = pc.match_substring_regex(
            pieces, f"^[{_LOWERCASE_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        translation_table = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LOWERCASE_LETTERS
        }
        translated = " ".join(
            pieces.filter(is_lowercase).to_numpy(zero_copy_only=False)
        ).translate(translation_table)
        lowercase_ids = _to_id_list_array(
            [token.id for token in tokenize(piece)] for piece in translated.split()
        )
        encoded = pa.concat_arrays(
            [self._encode_each(pieces.filter(~is_lowercase)), lowercase_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_lowercase, stable=True)))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [_EMPTY_ID_LISTS]
        for start, end in chunk_text_ranges(texts, 1 << 15):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end].to_pylist(), add_special_tokens=False
            )
            chunks.append(_to_id_list_array(encoding.ids for encoding in encodings))
        return pa.concat_arrays(chunks)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    lengths = []

    def record_length(ids: list[int]) -> list[int]:
        lengths.append(len(ids))
        return ids

    return to_list_array(
        np.fromiter(chain.from_iterable(map(record_length, id_lists)), np.uint32),
        lengths,
    )
