"""Byte-level BPE tokenization of full texts, encoding each distinct word only once per batch."""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hushgate.llm.arrays import lengths_to_offsets, expand_ranges, to_list

# Bytes that never start a whitespace character. 0xC2 and 0xE1 to 0xE3 are excluded as they can start a Unicode space.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_WORD_END = np.array([bytes([byte]).isalnum() for byte in range(256)])
_WORDS_PER_CALL = 256


def read_tokenizer(path: str) -> str:
    """Return the JSON of a `tokenizers` file after validating that `WordwiseTokenizer` produces the same ids."""
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config.get("normalizer")
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            f"{path} is no plain byte-level tokenizer: it normalizes, splits or adds to the text."
        )
    return tokenizer_json


class WordwiseTokenizer:
    """Tokenizes texts word by word, which is safe because byte-level BPE never merges across word boundaries."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, chunks: Iterable[list[bytes]]) -> Iterator[list[np.ndarray]]:
        """Yield the token ids of each text, one chunk at a time. Special token strings are encoded as ordinary text."""
        words, text_starts = zip(*map(_split_at_word_boundaries, chunks))
        words = pa.chunked_array(words).dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids, offsets = self._encode_words(words.chunks[-1].dictionary)
        token_counts = np.diff(offsets)
        for chunk, starts in zip(words.chunks, text_starts, strict=True):
            word_indices = chunk.indices.to_numpy()
            _, positions = expand_ranges(
                offsets[word_indices], token_counts[word_indices]
            )
            yield np.split(
                ids[positions],
                lengths_to_offsets(token_counts[word_indices])[starts[1:]],
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the start offset of each word."""
        id_batches = []
        word_strings = words.cast(pa.string())
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = to_list(word_strings[start : start + _WORDS_PER_CALL])
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(id_batches)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
        )


def _split_at_word_boundaries(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split at the space before a word and the period or comma after one. Return the segments and each text's start index."""
    texts = [
        text if text.isascii() else text.decode(errors="replace").encode()
        for text in texts
    ]
    content = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    is_boundary[spaces[_IS_WORD_START[content[spaces + 1]]]] = True
    is_boundary[punctuation[_IS_WORD_END[content[punctuation - 1]]]] = True
    is_boundary[text_starts] = True
    # Append an empty trailing segment so that the array is never empty.
    offsets = np.append(np.flatnonzero(is_boundary), len(content)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return words, np.searchsorted(offsets, text_starts[:-1])
