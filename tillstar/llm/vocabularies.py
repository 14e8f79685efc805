"""Tokenizer files, and the two ways in which tasks encode with them: with offsets, and word by word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstar.llm.arrays import (
    RaggedArray,
    numbered_words,
    sizes_to_offsets,
    split_and_encode_words,
)
from tillstar.params import ParameterError

# The steps of a tokenizer that lower-cases, drops white space, and keeps letters apart from punctuation.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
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
END_OF_WORD_SUFFIX = "</w>"

# Latin-1 letters and then punctuation. Such a word composes with nothing and holds no special token.
LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN_WORD_PATTERN = rf"^({LETTERS_PATTERN})([.,;:!?*#$%&]*)$"

WORDS_PER_CALL = 1000


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.json`` file of tokenizers or a ``.model`` file of sentencepiece, to be sent to tasks."""

    suffix: str
    content: bytes

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def load_vocabulary(name: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Read a tokenizer file from ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ParameterError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    path = Path(folder, name)
    if path.suffix not in (".json", ".model"):
        raise ParameterError(f"a tokenizer file ends in .json or .model, unlike {name}")
    return Vocabulary(path.suffix, path.read_bytes())


class EncodedText(NamedTuple):
    """A text's token ids, and as ``(tokens before, code points before)`` the places where a splice may be made."""

    ids: list[int]
    seams: list[tuple[int, int]]


class SentencePieceEncoder:
    """A sentencepiece BPE model. A splice may follow any token that completes a character."""

    def __init__(self, vocabulary: Vocabulary):
        self._model = SentencePieceProcessor(model_proto=vocabulary.content)

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def with_seams(self, text: str) -> EncodedText:
        found = self._model.encode(text, return_type="offset_mapping")
        seams = [
            (before, end)
            for before, (start, end) in enumerate(found["offsets"][:-1], 1)
            if end > start
        ]
        return EncodedText(found["ids"], seams)


class PreTokenizingEncoder:
    """A tokenizer that splits into words first. A splice may be made between words.

    Near the ends of a text none is offered, since the text may have been cut inside a special token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        specials = self._tokenizer.get_added_tokens_decoder().values()
        self._margin = 4 + max((len(token.content) for token in specials), default=0)

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def with_seams(self, text: str) -> EncodedText:
        found = self._tokenizer.encode(text, add_special_tokens=False)
        words = found.word_ids
        inner = range(self._margin, len(text) - self._margin)
        ends = enumerate((end for _, end in found.offsets[:-1]), 1)
        return EncodedText(
            found.ids,
            [
                (at, end)
                for at, end in ends
                if words[at - 1] != words[at] and end in inner
            ],
        )


def create_encoder(
    vocabulary: Vocabulary,
) -> SentencePieceEncoder | PreTokenizingEncoder:
    return (
        SentencePieceEncoder(vocabulary)
        if vocabulary.suffix == ".model"
        else PreTokenizingEncoder(vocabulary)
    )


class BatchEncoder:
    """Encodes many texts into the ids that the tokenizer's own library gives, without added special tokens.

    Where a tokenizer's steps show that a word's ids do not depend on its neighbours, each distinct word of a
    call is encoded only once.
    """

    def __init__(self, vocabulary: Vocabulary):
        steps = json.loads(vocabulary.content) if vocabulary.suffix == ".json" else {}
        normalizers = (steps.get("normalizer") or {}).get("normalizers")
        splitters = (steps.get("pre_tokenizer") or {}).get("pretokenizers")
        word_end = steps.get("model", {}).get("end_of_word_suffix")
        self._by_word = (normalizers, splitters, word_end) == (
            WORD_NORMALIZERS,
            WORD_PRE_TOKENIZERS,
            END_OF_WORD_SUFFIX,
        ) and all(
            re.fullmatch(r"<\S*", token["content"]) for token in steps["added_tokens"]
        )
        self._encoder = (
            vocabulary.tokenizer() if self._by_word else create_encoder(vocabulary)
        )
        if self._by_word:
            last_ids = [
                number
                for token, number in steps["model"]["vocab"].items()
                if token.endswith(END_OF_WORD_SUFFIX)
            ]
            self._ends_word = np.isin(
                np.arange(self._encoder.get_vocab_size()), last_ids
            )

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[RaggedArray]:
        """For each of some small arrays of texts, the ids of its texts."""
        if not self._by_word:
            for texts in chunks:
                rows = [
                    np.array(self._encoder.ids(text), np.uint32)
                    for text in texts.to_pylist()
                ]
                yield RaggedArray(
                    np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
                )
            return
        numbered, word_lists = zip(*map(numbered_words, chunks))
        words, parts, distinct = split_and_encode_words(
            pa.concat_arrays(word_lists), _normalize_plain_words
        )
        ids_of_words = parts.expanded(self._ids_of(distinct))
        for texts, bounds in zip(
            numbered, pairwise(sizes_to_offsets([len(listed) for listed in word_lists]))
        ):
            yield texts.expanded(words.rows(*bounds).expanded(ids_of_words))

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        only_letters = pc.match_substring_regex(words, f"^{LETTERS_PATTERN}$").to_numpy(
            zero_copy_only=False
        )
        ids, sizes = [], []
        for chosen, encode in (
            (only_letters, self._encode_joined),
            (~only_letters, self._encode_apart),
        ):
            alike = words.filter(chosen)
            for first in range(0, len(alike), WORDS_PER_CALL):
                found = encode(alike[first : first + WORDS_PER_CALL].to_pylist())
                ids.append(found.values)
                sizes.append(found.sizes)
        places = RaggedArray(
            np.argsort(np.argsort(~only_letters, kind="stable")),
            np.arange(len(words) + 1),
        )
        return places.expanded(
            RaggedArray(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))
        )

    def _encode_joined(self, words: list[str]) -> RaggedArray:
        """Encode runs of letters as one text, which takes half the time. Each has exactly one word-end token."""
        (found,) = self._encoder.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(found.ids, np.uint32)
        return RaggedArray(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))

    def _encode_apart(self, words: list[str]) -> RaggedArray:
        found = self._encoder.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        return RaggedArray(np.array(found.ids, np.uint32), sizes_to_offsets(sizes))


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """``Word,`` as ``word ,``: the same tokens from far fewer distinct strings. Other words stay as they are."""
    parted = pc.utf8_lower(
        pc.replace_substring_regex(words, PLAIN_WORD_PATTERN, r"\1 \2")
    )
    return pc.if_else(
        pc.match_substring_regex(words, PLAIN_WORD_PATTERN), parted, words
    )
