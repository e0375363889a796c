"""Word-level tokenization with caching, so that each distinct word is encoded about once."""

import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabloop.llm.batches import split_words, iter_text_slices

CACHE_BYTES = 32 * 1024 * 1024
END_OF_LATIN = 0x250
TRAILING_PUNCTUATION = ".,:;!?"


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    """Return the token IDs of a text, packed as little-endian unsigned 32-bit integers."""
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


class WordEncoder:
    """Produces the same token IDs as ``encode_text``, for tokenizers that split on whitespace and discard it.

    Normalisation and pre-tokenization dominate a tokenizer's run time. The encoder therefore precomputes the
    normalised form of each Latin letter and which trailing punctuation is split off, and passes words made of
    those characters directly to the tokenizer's model. The first words seen, which are mostly the common
    ones, are cached until the cache reaches ``CACHE_BYTES``.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._cache = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._spellings = {}
        for letter in filter(str.isalpha, map(chr, range(END_OF_LATIN))):
            normalized = "".join(self._pieces(letter))
            if normalized and self._pieces(f"{letter}a{letter}{letter}") == [
                f"{normalized}a{normalized}{normalized}"
            ]:
                self._spellings[ord(letter)] = normalized
        self._ignores_case = (
            string.ascii_uppercase.translate(self._spellings) == string.ascii_lowercase
        )
        self._marks = "".join(
            char
            for char in TRAILING_PUNCTUATION
            if self._pieces(f"a{char}") == ["a", char]
        )
        letters = "".join(map(chr, self._spellings))
        self._plain = f"[{letters}]+"

        sample = " It's 12  Words,\tor\r\n(fewer) . "
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_supported = (
            letters
            and self._marks
            and all(content.strip(letters + self._marks) for content in added_tokens)
        )
        if not is_supported or list(self.encode(pa.array([sample]))) != [
            encode_text(tokenizer, sample)
        ]:
            raise ValueError("this tokenizer cannot be applied word by word")

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _new_ids(self, words: pa.Array) -> Iterator[bytes]:
        is_latin_word = re.compile(self._plain).fullmatch
        tokenize = self.tokenizer.model.tokenize
        for word in words.to_numpy(zero_copy_only=False):
            if is_latin_word(word):
                yield pack_ids(
                    [token.id for token in tokenize(word.translate(self._spellings))]
                )
            else:
                yield encode_text(self.tokenizer, word)

    def _cached_ids(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Look up the cached words in the input, not the reverse, so that the hash table is built on the smaller side.
        positions = pc.index_in(self._cache["word"], encoded.dictionary)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._cache["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        new_words = encoded.dictionary.take(misses)
        new_ids = pa.array(self._new_ids(new_words), pa.binary())
        if self._cache.nbytes < CACHE_BYTES:
            self._cache = pa.concat_tables(
                [self._cache, pa.table({"word": new_words, "ids": new_ids})]
            )
        order = np.append(hits, misses).argsort()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            order[encoded.indices.to_numpy()]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_latin_word = pc.match_substring_regex(
            words, f"^{self._plain}[{self._marks}]?$"
        )
        stripped = pc.if_else(is_latin_word, pc.ascii_rtrim(words, self._marks), words)
        punctuation = pc.if_else(
            pc.equal(stripped, words), "", pc.utf8_slice_codeunits(words, -1)
        )
        if self._ignores_case:
            stripped = pc.if_else(is_latin_word, pc.ascii_lower(stripped), stripped)
        ids = self._cached_ids(pa.concat_arrays([stripped, punctuation]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token IDs of each text."""
        slices = [
            split_words(text_slice)
            for text_slice in iter_text_slices(texts.cast(pa.string()))
        ]
        encoded = pa.concat_arrays(
            [text_slice.vocabulary for text_slice in slices]
        ).dictionary_encode()
        ids = self._word_ids(encoded.dictionary)
        indices = encoded.indices
        for offsets, codes, vocabulary in slices:
            slice_ids = ids.take(indices[: len(vocabulary)])
            indices = indices[len(vocabulary) :]
            yield from pc.binary_join(
                pa.ListArray.from_arrays(offsets, slice_ids.take(codes)), b""
            ).to_pylist()
