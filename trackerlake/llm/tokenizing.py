"""Encode text as token ids inside Spark tasks, using a pretrained vocabulary file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trackerlake.llm.tables import split_into_chunks

# Each task caches the token ids of up to this many words (about 40 MB). Further words are encoded without caching.
_REMEMBERED_WORDS = 1_000_000
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PUNCTUATION = ".,;:!?#$%&*"


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``folder`` (default ``$TOKENIZER_DIR``). It is serialized with the tasks that use it."""
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens."""
    # Disable tokenizer parallelism by default, since Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (
        chunk.to_pylist() for chunk in split_into_chunks(texts, pc.binary_length(texts))
    )
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return _to_id_list_array(encoding.ids for encoding in chain.from_iterable(encoded))


class WordwiseEncoder:
    """Produces the same ids as ``encode`` several times faster by encoding each distinct word once.

    Only valid for tokenizers that drop whitespace, never merge across whitespace or between a letter and
    trailing punctuation, and preprocess each Latin letter independently. The constructor checks a probe
    string, which rejects most incompatible tokenizers.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = _to_id_list_array([])
        normalized = (
            map(tokenizer.normalizer.normalize_str, _LETTERS)
            if tokenizer.normalizer
            else _LETTERS
        )
        pre_tokenized = (
            tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in normalized
        )
        self._prepared_letters = str.maketrans(dict(zip(_LETTERS, pre_tokenized)))
        probe = pa.array([f" {_LETTERS}{_PUNCTUATION}\t\r\n Two  words."])
        if self(probe) != encode(tokenizer, probe):
            raise ValueError("This tokenizer cannot be applied word by word.")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_distinct_word(texts, self._with_punctuation_apart)

    def _with_punctuation_apart(self, words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(
            words, f"([{_LETTERS}])([{_PUNCTUATION}]+)$", r"\1 \2"
        )
        return _encode_by_distinct_word(separated, self._remembered)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        # Dictionary indices are assigned in order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        num_cached = len(self._words)
        ids = pa.concat_arrays(
            [
                self._ids,
                _to_id_list_array(
                    self._encoded(dict_encoded.dictionary[num_cached:].to_pylist())
                ),
            ]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encoded(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Words of only Latin letters call the model directly, which is 3x faster."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word.strip(_LETTERS):
                yield self._tokenizer.encode(word, add_special_tokens=False).ids
            else:
                yield (
                    [
                        token.id
                        for token in tokenize(word.translate(self._prepared_letters))
                    ]
                    if word
                    else []
                )


def _encode_by_distinct_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    ids_per_word = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
    )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    offsets, ids = array("i", [0]), array("i")
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
