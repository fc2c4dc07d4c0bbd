"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import re
from functools import cached_property
from itertools import chain
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodtape.llm.arrays import lengths_to_offsets
from moodtape.llm.texts import Texts

_REMEMBERED_BYTES = 64 * 2**20
_WORDS_PER_CALL = 64

# End of the Latin, Greek and Cyrillic code points. Their letters never combine with each other.
_ALPHABETS_END = 0x530

# Added tokens matching this pattern never span words or occur inside a purely alphabetic word.
_BRACKETED = re.compile(r"[<\[][^\s,.]*[>\]]")


class TextEncoder:
    """Encodes each text in full, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        rows = [
            np.array(self._encoded([text])[0], np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by caching them per word.

    The tokenizer must drop whitespace, split off punctuation and encode words independently of
    context. Each worker can then tokenize a word once and keep the result in a size-bounded cache.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = _pre_tokenize(Texts.of(texts))
        dict_encoded = words.dictionary_encode()
        token_ids = self._spell(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.take(offsets).to_numpy(),
        )

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct ``words``, tokenizing and caching any new ones."""
        while self._words.nbytes + self._spellings.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache: words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._spellings = self._words[:half], self._spellings[:half]
        hits = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = (cache_idx < 0).nonzero()[0]
        is_alpha = self._are_plain(words.take(misses))
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_idx[np.r_[misses[is_alpha], misses[~is_alpha]]] = len(
            self._words
        ) + np.arange(len(misses))
        new_token_ids = self._ask_model(alpha_words), self._ask_tokenizer(other_words)
        self._words = pa.concat_arrays([self._words, alpha_words, other_words])
        self._spellings = pa.concat_arrays([self._spellings, *new_token_ids])
        return self._spellings.take(cache_idx)

    @cached_property
    def _letters(self) -> dict[int, str]:
        """Translation table from each context-independent letter to its normalized form."""
        tokenizer = self._tokenizer

        def preprocess(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            tokenizer.pre_tokenizer is None
            or preprocess(" one,\t\ntwo six.") != ["one", ",", "two", "six", "."]
            or not all(map(_BRACKETED.fullmatch, added_tokens))
        ):
            raise ValueError(
                "this tokenizer does not part words at white space: use a TextEncoder"
            )
        letters = (
            ch for ch in map(chr, range(_ALPHABETS_END)) if category(ch) in ("Lu", "Ll")
        )
        normalized = {ch: "".join(preprocess(ch)) for ch in letters}
        return {
            ord(ch): form
            for ch, form in normalized.items()
            if preprocess(f"a{ch}a") == [f"a{form}a"]
        }

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        remainder = pc.utf8_ltrim(words, "".join(map(chr, self._letters)))
        return pc.binary_length(remainder).to_numpy() == 0

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words made up only of ``_letters`` by calling the model directly.

        This bypasses the normalizer and pre-tokenizer, which account for most of the cost.
        """
        normalized = " ".join(words.to_numpy(zero_copy_only=False)).translate(
            self._letters
        )
        tokenized = map(self._tokenizer.model.tokenize, normalized.split())
        rows = ([token.id for token in tokens] for tokens in tokenized)
        return pa.array(rows, self._spellings.type, size=len(words))

    def _ask_tokenizer(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        rows = chain.from_iterable(map(self._encoded, batches))
        return pa.array(rows, self._spellings.type, size=len(words))


def _pre_tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the index of each text's first word.

    Splits on whitespace, and before a comma or period that follows a lowercase ASCII letter.
    """
    data = texts.data
    is_punctuation = (data[1:] == ord(",")) | (data[1:] == ord("."))
    words = texts.words(
        cut_after=is_punctuation & (data[:-1] - np.uint8(ord("a")) < 26)
    )
    packed = Texts(
        data[texts.is_in_word], lengths_to_offsets(words.ends - words.starts)
    )
    return packed.to_arrow().view(pa.string()), words.offsets
